"""Reusable DataFrame transforms that stay distributed under key skew."""
