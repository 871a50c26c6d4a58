"""DataFrame transformations that are independent of input tables and output paths."""
