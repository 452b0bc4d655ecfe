"""Machine learning models trained on the store's logs and catalog."""
