"""Structured Streaming jobs. Each job resumes from its checkpoint and retains late-arriving messages."""
