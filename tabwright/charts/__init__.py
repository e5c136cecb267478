"""Chart specs and data preparation for each chart type."""
