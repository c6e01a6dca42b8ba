"""sources of sendwave."""
