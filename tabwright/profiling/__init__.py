"""Data profiling: column statistics, semantic types, data quality and target column detection."""
