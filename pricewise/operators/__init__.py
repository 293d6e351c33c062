"""Reusable DataFrame operators: dedup, encoding, scaling, selection,
evaluation, tree scoring and boosted-tree training."""
