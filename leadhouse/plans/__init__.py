"""Batch jobs that create and load the warehouse."""
