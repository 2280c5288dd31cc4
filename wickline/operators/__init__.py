"""DataFrame transformations, each of which processes all series in a table at once."""
