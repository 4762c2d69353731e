"""Reusable DataFrame operators: relational blocks, row placement, min-hash
and LSH, exact set similarity, hot-key pairing, connected components,
sketches and feed parsing/merging."""
