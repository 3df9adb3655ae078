"""Data I/O: explicit raw schemas, CSV extracts, versioned tables and scratch storage."""
