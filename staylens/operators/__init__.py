"""DataFrame operators: fills, ranking, profiling, encoding, text, models."""
