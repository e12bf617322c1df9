"""DataFrame -> DataFrame transformations: relational, lookup, traffic, text, graph."""
