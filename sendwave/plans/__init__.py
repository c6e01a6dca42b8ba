"""plans of sendwave."""
