"""Analytics over taxi trips, which are heavily skewed by pickup zone, and the zone lookup table."""
