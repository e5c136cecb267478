"""Training, cross-validation, ensembles and scoring."""
