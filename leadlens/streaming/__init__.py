"""Structured Streaming versions of the running visit KPIs."""
