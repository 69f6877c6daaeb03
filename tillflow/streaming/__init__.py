"""Structured Streaming jobs. All of them resume from checkpoints and accept arbitrarily late data."""
