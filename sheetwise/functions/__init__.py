"""Column-level functions: text cleaning, number/money/date/percent parsing, formatting."""
