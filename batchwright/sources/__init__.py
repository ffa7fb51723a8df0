"""I/O for table folders, the warehouse, delimited files and scratch storage."""
