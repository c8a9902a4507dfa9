"""Generic DataFrame operators the pipeline is built from: skew-safe
positions, size-checked broadcasts, keyed merges and constraint checks."""
