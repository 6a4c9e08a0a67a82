"""Sources: declared schemas, typed table reads and literal row dumps."""
