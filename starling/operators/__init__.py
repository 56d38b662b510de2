"""Generic DataFrame operators: keys, dimensions, grouped counts, top-k, profiles."""
