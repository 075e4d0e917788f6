"""Table schemas, table readers and result writers."""
