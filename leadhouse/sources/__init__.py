"""Data sources and sinks: source directories, CSV files, databases and warehouse tables."""
