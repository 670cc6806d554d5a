"""Prediction and clustering models trained on the tables. Results are advisory; allocation never depends on them."""
