"""Data sources and sinks: raw tables, delivered files and the warehouse."""
