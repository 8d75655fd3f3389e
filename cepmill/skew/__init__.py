"""Skew-resistant joins, ordered scans, medians and rankings.

No rows are dropped or sampled: hot groups are split, and the partial results are merged exactly.
"""
