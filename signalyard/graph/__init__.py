"""Graph algorithms over an edge DataFrame with ``src`` and ``dst`` columns."""
