"""Frequent pattern mining, column statistics and tall matrix decompositions."""
