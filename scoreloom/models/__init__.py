"""Statistical models of scores, fitted from sums aggregated in Spark."""
