"""Column expressions that never raise on invalid values and ignore the session time zone."""
