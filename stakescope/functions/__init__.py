"""Column expressions for exact arithmetic, UTC dates, strict JSON parsing and labels."""
