"""Column helpers and small per-batch parsers."""
