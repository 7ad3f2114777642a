"""Structured Streaming pieces: sinks, the REST sink, per-batch SQL, restartable runs."""
