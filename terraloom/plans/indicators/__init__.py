"""Yearly country statistics."""
