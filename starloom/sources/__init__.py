"""Data sources and sinks: input tables, delimited extract files and warehouse tables."""
