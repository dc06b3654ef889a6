"""Table storage: the data lake layout and crash-safe Parquet writes."""
