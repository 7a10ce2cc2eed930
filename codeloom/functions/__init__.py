"""Column expressions: text cleaning, field splitting and naming rules."""
