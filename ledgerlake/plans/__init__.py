"""Builders from feed DataFrames to warehouse, customer, report and model tables."""
