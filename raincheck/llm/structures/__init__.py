"""Task-local data structures that operate on a bounded subset of rows."""
