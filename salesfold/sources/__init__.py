"""Readers and writers: the Parquet store, the raw change feed, JDBC and exports."""
