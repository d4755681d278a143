"""Data sources and sinks: Parquet archives, landed JSON, the table store and SQL databases."""
