"""functions of sendwave."""
