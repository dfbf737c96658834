"""Models trained on feedback and evaluated on held-out data."""
