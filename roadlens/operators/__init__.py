"""DataFrame operators: cleaning, labels, windows, profiling, splits, scaling, sequences, metrics and models."""
