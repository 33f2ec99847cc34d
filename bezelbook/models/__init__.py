"""Models trained on orders and master data. Predictions are deterministic for a given input."""
