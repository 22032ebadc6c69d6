"""Raw source schemas, readers and raw-layer registration."""
