"""Source validation and reconciliation of hotel attributes across providers."""
