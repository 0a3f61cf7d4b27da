"""Column-level functions: projection, planar geometry, text matching."""
