"""Model explainability: feature attributions and local surrogate models."""
