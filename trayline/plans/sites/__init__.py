"""Site comparisons and intraday and seasonal sales trends."""
