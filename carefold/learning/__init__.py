"""Prediction and scoring models trained on the database tables."""
