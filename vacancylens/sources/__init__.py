"""Readers and writers for advert folders, CSV snapshots, Parquet tables and stored tables updated over time."""
