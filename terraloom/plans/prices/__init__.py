"""Monthly food prices: seasonal models and price-spike alerts."""
