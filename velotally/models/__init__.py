"""Rating, prediction and record linkage models trained on the full archive."""
