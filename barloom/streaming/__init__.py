"""Structured Streaming jobs. Each resumes from its checkpoint and can safely replay its last micro-batch."""
