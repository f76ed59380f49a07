"""Sources: Parquet tables, export files landed as text lines, and their CSV records."""
