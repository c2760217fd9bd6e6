"""DataFrame transformations: Silver-layer rules and the skew-safe primitives used by the marts."""
