"""Stayweave: clean, match, rank and search hotel listings from many booking sites on Spark."""

__version__ = "0.1.0"
