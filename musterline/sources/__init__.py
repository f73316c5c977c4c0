"""Table schemas, readers, the state store and the text sinks."""
