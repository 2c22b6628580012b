"""Census income classification using feature hashing, feature crosses and embeddings."""
