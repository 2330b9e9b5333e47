"""Streaming jobs that incrementally update stored tables as reviews and predictions arrive."""
