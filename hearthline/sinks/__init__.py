"""Writers for Parquet tables and CSV reports."""
