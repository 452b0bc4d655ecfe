"""Schema definitions, table and topic readers, and output sinks."""
