"""Sentiment analytics for a social feed, using Spark batch and streaming jobs."""

__version__ = "0.1.0"
