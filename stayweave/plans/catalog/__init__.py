"""Publish and update the catalogue, which has one row per hotel with all its offers."""
