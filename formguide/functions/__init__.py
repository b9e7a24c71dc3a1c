"""Column expressions for URLs, page markup, embedded JSON and numbers."""
