"""Column expressions shared by the operators: text rendering, dates, codes."""
