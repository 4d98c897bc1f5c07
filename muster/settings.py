"""Modelling settings shared by all jobs."""

SEED = 42
FOLDS = 5

# Changes are screened with the quick seeds, and promising ones are confirmed with the full list.
QUICK_SEEDS = (42, 7, 21, 99, 123)
FULL_SEEDS = (*QUICK_SEEDS, 0, 1, 2, 3, 4)

# Accuracy gain above which a change is classified as strong.
STRONG_GAIN_THRESHOLD = 0.001

# Means and gains are compared at this precision, so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 12

# Expected survivor counts are normalised to this many passengers, regardless of table size.
COUNT_BASE = 418
TARGET_COUNTS = (130, 135, 140, 145, 150, 152, 155, 160, 165, 170)
PLAUSIBLE_COUNT_RANGE = (145, 175)
