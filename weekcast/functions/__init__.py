"""Column expressions: calendar rules, recode tables and key building."""
