"""Incremental and Structured Streaming jobs: versioned merges, bookmarks,
exactly-once file processing and streaming decoders."""
