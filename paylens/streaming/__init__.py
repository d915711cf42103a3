"""Structured Streaming jobs and batch replays of streams."""
