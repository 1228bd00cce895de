"""Listing price history and price comparisons across providers and markets."""
