"""Model training and inference. Scores stay distributed; only model parameters are collected."""
