"""Deduplication, missing value imputation, outlier clipping, type coercion and spelling correction."""
