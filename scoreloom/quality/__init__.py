"""Data quality checks for incoming deliveries, pending loads and stored tables."""
