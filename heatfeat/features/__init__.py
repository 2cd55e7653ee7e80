"""Per-heat features from the shop logs, and the wide feature table used for model training."""
