"""Retail pipelines for orders, customers and products across multiple brands and shop platforms."""
