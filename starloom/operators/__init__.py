"""Generic DataFrame operators: cleaning, keys, dimensions, lookups and checks."""
