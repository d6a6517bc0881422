"""Batch jobs that write tables: full builds, checks, deliveries, merges and histories.

Every job can be interrupted at any point and safely rerun.
"""
