"""Column-level building blocks: missing-value predicates, statistics and ranking."""
