"""Column expressions for local dates and times, event parameters and ratios."""
