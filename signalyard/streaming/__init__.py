"""Structured Streaming jobs. All aggregate by event time and resume from their checkpoints."""
