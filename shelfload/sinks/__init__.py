"""Data sinks: catalog tables, file directories and external connectors."""
