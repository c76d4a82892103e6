"""DataFrame-in, DataFrame-out operators of the ranking service."""
