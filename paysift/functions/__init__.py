"""Column expressions for raw text parsing, JSON lines, timestamps and numbers."""
