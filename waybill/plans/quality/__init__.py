"""Read-only data quality checks on input tables. Each reports the rows that violate one type of constraint."""
