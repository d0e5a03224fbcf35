"""Data quality checks for issues the jobs silently accept, and audits of how data was processed."""
