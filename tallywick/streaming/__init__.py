"""Structured Streaming jobs that update results incrementally and recover after restarts."""
