"""PySpark reports, integrity checks and change processing for road freight data."""
