"""Readers for raw source tables and storage for job output tables."""
