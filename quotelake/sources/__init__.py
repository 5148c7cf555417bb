"""Data sources and sinks: input tables, quote providers, file storage and the catalog."""
