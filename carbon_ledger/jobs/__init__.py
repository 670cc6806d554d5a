"""Batch jobs. Each takes input data and a destination, runs any required validation and writes its results."""
