"""Whole jobs composed from the operators: moderation, harvest and reports."""
