"""Structured Streaming jobs that incrementally update tables as payments and bookings arrive."""
