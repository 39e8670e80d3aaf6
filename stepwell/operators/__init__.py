"""DataFrame-to-DataFrame transformations, independent of rollup storage."""
