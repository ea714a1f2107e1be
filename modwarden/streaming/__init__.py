"""Structured Streaming versions of the moderation job and its consumers."""
