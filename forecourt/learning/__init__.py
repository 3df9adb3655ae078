"""Spark ML models trained on historical warehouse data. Each job saves its model and reloads it for scoring."""
