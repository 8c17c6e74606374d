"""Readers and writers for input tables, landed files, spreadsheets, stored tables and exports."""
