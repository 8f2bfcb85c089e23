"""Column expressions for loosely typed JSON, typed store values, timestamps and listing states."""
