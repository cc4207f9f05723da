"""Column expressions for user-entered text, wall-clock timestamps and monetary amounts."""
