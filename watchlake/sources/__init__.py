"""I/O for landing files, lake tables, job watermarks and scratch storage."""
