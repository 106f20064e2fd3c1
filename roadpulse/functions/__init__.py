"""Column functions: built-in expressions only, usable in batch and streaming plans."""
