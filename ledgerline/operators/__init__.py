"""DataFrame-to-DataFrame steps of the revenue-operations model."""
