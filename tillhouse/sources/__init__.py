"""Data sources and sinks: table definitions, readers, data generators and table storage."""
