"""Machine learning models trained on Silver events."""
