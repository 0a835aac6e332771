"""Jobs: bronze, silver, gold, the full refresh, and exploration and lifecycle jobs over stored tables."""
