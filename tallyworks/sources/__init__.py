"""Input readers and table storage for Parquet, delimited text and relational databases."""
