"""Jobs for raster data stored as pixel tables."""
