"""Input table readers and Parquet storage for results."""
