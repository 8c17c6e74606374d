"""PySpark jobs for the sensor, country, raster, vector and document data of an environmental portal."""

__version__ = "0.1.0"
