"""Column expressions: event times, cleaning rules, risk rules, CSV cells and JSON messages."""
