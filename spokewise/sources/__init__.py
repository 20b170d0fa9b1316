"""Input readers for typed Parquet tables and directories of workbooks and CSV files."""
