"""Column expressions shared by all layers. All are built-ins; none runs Python per row."""
