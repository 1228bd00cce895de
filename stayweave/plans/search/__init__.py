"""Ranked, paginated catalogue search and search log reports."""
