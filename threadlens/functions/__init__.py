"""Column expressions for dates, text, numbers, CSV fields and Q&A domain logic."""
