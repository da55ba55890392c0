"""Column expressions: text clean-up, exact money arithmetic, zone-less time arithmetic."""
