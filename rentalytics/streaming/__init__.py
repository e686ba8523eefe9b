"""Structured Streaming forms of the calendar cleaning, booking counts,
monthly review counts and sentiment labelling."""

__all__ = [
]
