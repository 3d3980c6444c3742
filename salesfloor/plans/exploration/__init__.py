"""The exploration dataset and its distributions."""
