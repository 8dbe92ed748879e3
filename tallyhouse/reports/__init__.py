"""Cube reports over the stored fact tables."""
