"""Structured Streaming jobs. Each checkpoints its progress and can be stopped and restarted at any time."""
