"""Readers for files, web pages and databases, and table storage for job output."""
