"""Insight reports on orders, customers, products and markets, built from the fact table or valid invoice lines."""
