"""Replace PII and secrets with realistic surrogates, keeping references to each entity consistent."""
