"""Structured Streaming jobs that keep current state from listing and polling streams."""
