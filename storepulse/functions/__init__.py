"""Column expressions: the store's business rules, and helpers for money, time, text and JSON."""
