"""Data quality checks for the source and warehouse tables."""
