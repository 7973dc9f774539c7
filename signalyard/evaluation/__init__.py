"""Exact model evaluation metrics, computed with distributed aggregations."""
