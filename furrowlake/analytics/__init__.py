"""Exact analyses of orders, customers, products, stock and fields."""
