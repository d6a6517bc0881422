"""Column expressions for decimal arithmetic, timezone-naive timestamps and strict CSV parsing."""
