"""Column expressions shared by the jobs: names, labels, dates, money parsing and exact rounding."""
