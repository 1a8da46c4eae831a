"""Column expressions shared by the operators. None depends on the session time zone."""
