"""Trade, employment and material flows."""
