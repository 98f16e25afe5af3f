"""Small, deterministic machine learning models trained on warehouse data."""
