"""Column expressions: period keys, zone flags, strict date and time parsing."""
