"""DataFrame operators.  Each takes a DataFrame and returns one (or a pair)."""
