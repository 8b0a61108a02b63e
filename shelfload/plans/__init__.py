"""End-to-end load and maintenance jobs built from sources, operators and sinks."""
