"""Column expressions: parse rules, keys, labels, rounding and time buckets."""
