"""Column functions: strict JSON bodies, counts, times, months and entity decoding."""
