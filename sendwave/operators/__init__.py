"""operators of sendwave."""
