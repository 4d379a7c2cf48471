"""Column functions: the working-day calendar, base units, rounding and status rules."""
