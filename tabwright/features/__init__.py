"""Feature encoding, scaling and selection for converting a table to a numeric matrix."""
