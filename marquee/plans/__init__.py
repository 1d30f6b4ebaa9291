"""End-to-end jobs over a folder of tables (one Parquet file per table)."""
