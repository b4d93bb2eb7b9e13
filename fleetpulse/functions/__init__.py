"""Column-level functions: message decoding, activity test, time and line formats."""
