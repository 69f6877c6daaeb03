"""Data sources and sinks: input datasets, topics and warehouse tables."""
