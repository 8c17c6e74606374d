"""Air-quality readings: loading, quality control and monitoring."""
