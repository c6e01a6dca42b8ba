"""streaming of sendwave."""
