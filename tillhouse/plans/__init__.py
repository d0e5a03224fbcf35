"""Retail pipeline jobs: landing to bronze, bronze to silver, silver to gold, and maintenance."""
