"""Model evaluation: cross-validation folds, the hit rate metric and a baseline predictor."""
