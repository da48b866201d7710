"""Statistical models of delivery behaviour, fitted with Spark aggregations."""
