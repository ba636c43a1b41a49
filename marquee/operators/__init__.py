"""Table-agnostic building blocks the reports are made of."""
