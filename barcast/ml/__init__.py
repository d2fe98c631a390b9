"""Train/test splits, models and hyperparameter searches for distributed feature data."""
