"""Data sources and sinks: files, the table store, the statistics API and databases."""
