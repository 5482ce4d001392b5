"""Column expressions: date parsing, calendar fields, week rules, zodiac, text and money helpers."""
