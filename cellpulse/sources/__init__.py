"""Readers and writers: Parquet tables, counter files, the history CSV, keyed
dimension tables, Kafka topics and topic folders, the hour-partitioned
serving store and the model store."""
