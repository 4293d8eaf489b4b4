"""Structured Streaming jobs over the headline and post topics."""
