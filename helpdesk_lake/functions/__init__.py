"""Column helpers: parsing, calendar attributes and metric expressions."""
