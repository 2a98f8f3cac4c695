"""Readers for match feeds: Parquet tables and raw CSV feed files."""
