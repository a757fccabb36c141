"""Batch jobs that read input files and publish output tables."""
