"""Experiments with the seed-averaged stacking ensemble: screen variants, confirm gains, blend and write predictions."""
