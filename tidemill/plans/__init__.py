"""Query plan helpers for lineage truncation, parallelism and broadcast size checks."""
