"""Table-agnostic DataFrame transformations.

Operators that learn parameters from data (outlier fences, category levels, ranges, cluster centres) have
separate fit and apply steps, so parameters fitted on one table can be saved and applied to another.
"""
