"""Statistical models and estimates built on the published series."""
