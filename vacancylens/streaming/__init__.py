"""Structured Streaming jobs that keep stored tables up to date regardless of arrival order, batch size or restarts."""
