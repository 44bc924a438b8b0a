"""I/O for Parquet tables, delivered log files and job output folders."""
