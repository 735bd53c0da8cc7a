"""Column expressions for timestamps, ref names, versions and Git object headers."""
