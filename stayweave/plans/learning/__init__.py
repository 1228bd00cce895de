"""Machine learning models for cases that the hand-written rules and formulas do not cover."""
