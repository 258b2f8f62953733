"""ML models trained on the lake: product categories, customer clusters, repurchase, revenue and recommendations."""
