"""Estimators that use richer historical features than the production formula's global rate."""
