"""Feature engineering for text, categorical and numeric data."""
