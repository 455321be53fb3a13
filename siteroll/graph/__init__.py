"""Iterative graph algorithms on edge DataFrames with string ``src`` and ``dst`` columns.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration. Checkpointed tables are also combined with plain joins,
so adaptive query execution can split partitions skewed by high-degree nodes.
"""
