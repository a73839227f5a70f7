"""Data quality: declarative checks and their runner, table constraints, audits and profiling."""
