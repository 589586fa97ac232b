"""Writers: Parquet folders, catalog tables and message topics."""
