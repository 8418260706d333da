"""Column expressions: date normalisation, quantity checks, rates and labels."""
