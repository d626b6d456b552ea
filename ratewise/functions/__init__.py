"""Column-level building blocks: ``Column -> Column`` functions."""
