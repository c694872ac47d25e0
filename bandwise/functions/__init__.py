"""Column expressions: exact share arithmetic, the band rule and row validity."""
