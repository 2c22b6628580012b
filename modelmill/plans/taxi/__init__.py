"""Taxi trip pipelines: high-tip prediction, from data extraction to sliced evaluation."""
