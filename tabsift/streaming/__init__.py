"""Structured Streaming jobs that update tables incrementally and can be stopped and resumed at any time."""
