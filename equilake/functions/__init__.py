"""Column-level building blocks: scalar expressions and aggregate measures."""
