"""Model selection based on dataset meta-features and past benchmark results."""
