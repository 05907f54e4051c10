"""Per-image NumPy helpers that run inside Spark tasks."""
