"""Jobs that detect data quality issues and explain their impact on the reports."""
