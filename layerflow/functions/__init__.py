"""Column expressions and per-partition helpers: time parsing, conforming, record codec."""
