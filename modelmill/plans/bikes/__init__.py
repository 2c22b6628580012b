"""Bike ride duration prediction jobs, from raw rental ingestion to drift-triggered retraining."""
