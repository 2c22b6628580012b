"""Sharding, augmentation, classification and evaluation pipelines for small labeled images."""
