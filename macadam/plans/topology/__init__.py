"""Road network topology analysis."""
