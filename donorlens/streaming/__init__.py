"""Structured Streaming jobs over the gift and solicitation feeds."""
