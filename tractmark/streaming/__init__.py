"""Structured Streaming jobs that update tables as geocoder responses and CSV deliveries arrive."""
