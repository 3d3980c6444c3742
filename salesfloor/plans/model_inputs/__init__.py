"""Model rows, validation folds and encodings."""
