"""Reports on logged predictions: scores, errors, segments and overfitting."""
