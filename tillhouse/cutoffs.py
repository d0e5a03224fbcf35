"""Default cutoff dates for reports and models."""

from datetime import date

# Customer metrics include sales before this date.
REPORTING_DATE = date(2026, 3, 13)

# Sales loaded before this date are considered published.
LAST_PUBLICATION_DATE = date(2026, 2, 1)

# Snapshot dates for the product catalogue comparison.
OLD_CATALOGUE_DATE = date(2025, 12, 1)
NEW_CATALOGUE_DATE = date(2026, 3, 1)

# Models are trained on sales before this date and evaluated on sales on or after it.
HOLDOUT_START = date(2026, 2, 16)

# Train/holdout split for churn, whose labels need a four-week observation window.
CHURN_HOLDOUT_START = date(2026, 2, 9)
