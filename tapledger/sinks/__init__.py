"""Writers for the outputs: Parquet tables, a relational database and report files."""
