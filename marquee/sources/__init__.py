"""Reading and writing catalogue tables."""
