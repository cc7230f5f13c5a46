"""Models trained on the link graph. Each module also evaluates its model on held-out data."""
