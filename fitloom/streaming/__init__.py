"""Streaming jobs that update tables incrementally as files arrive and can be stopped and restarted at any time."""
