"""Generic DataFrame operators: merging, change capture, quality checks, top-k."""
