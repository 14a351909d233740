"""Schema definitions and I/O for Parquet tables, CSV files and a JDBC warehouse."""
