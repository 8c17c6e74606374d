"""Maintenance jobs for the portal's dataset catalog."""
