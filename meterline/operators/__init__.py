"""DataFrame operators: parsing splits, quality, metrics, reports and versioned tables."""
