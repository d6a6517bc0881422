"""DataFrame transformations, from typed rows to cycles, breakage, backtests and checks."""
