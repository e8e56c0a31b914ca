"""Structured Streaming jobs: the dataset built as posts arrive, the live topic ranking,
request scoring, and the batch upsert of late or repeated posts."""
