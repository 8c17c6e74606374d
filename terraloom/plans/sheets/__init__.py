"""Jobs for parsing and georeferencing spreadsheet reports and wide country tables."""
