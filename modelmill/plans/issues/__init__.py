"""Bug tracker issue pipelines: text pair preparation and title generation from issue bodies."""
