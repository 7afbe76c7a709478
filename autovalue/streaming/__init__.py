"""Structured Streaming versions of request scoring and request-error monitoring."""
