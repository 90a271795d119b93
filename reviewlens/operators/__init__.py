"""Pure DataFrame-to-DataFrame transforms."""
