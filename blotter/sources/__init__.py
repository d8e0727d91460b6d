"""Table specifications, readers and writers."""
