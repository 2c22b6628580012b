"""Readers and writers: tables, landing files, CSV and JSON records, tar shards and datasets."""
