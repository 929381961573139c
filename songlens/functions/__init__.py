"""Column expressions: text cleaning, lookup and canonical keys, vector arithmetic."""
