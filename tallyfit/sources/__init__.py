"""I/O for input tables, text files, catalog tables, batch folders and shared storage."""
