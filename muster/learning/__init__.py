"""Data-parallel training, scoring and stacking of many classifiers at once."""
