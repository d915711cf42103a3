"""Landing readers and table sinks."""
