"""Column roles, the id hash and shared column expressions."""
