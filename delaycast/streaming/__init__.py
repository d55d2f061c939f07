"""Structured Streaming jobs: decoding, validation, scoring and the prediction feed."""
