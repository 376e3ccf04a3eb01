"""DataFrame transformations. They compose with ``DataFrame.transform`` and do not write output tables."""
