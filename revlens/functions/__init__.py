"""Column expressions shared by the jobs (dates, hashes, city keys)."""
