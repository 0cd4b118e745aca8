"""Jobs that take directory paths, chain operators and persist the results."""
