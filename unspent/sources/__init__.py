"""Readers and writers for raw tables, CSV feeds, stored tables and shared scratch space."""
