"""Operators on commit graphs of any size and depth.

A graph is a DataFrame with one row per commit: ``repo_name``, ``commit_hash``, ``parents`` and
``author_ts``. Traversal stops at parents that have no row. Timestamps only affect how commits are
partitioned, never the results.

Histories are narrow and deep, so one join per hop would take thousands of iterations. Instead, Spark
partitions the commits into blocks of bounded size (``blocks``), each task traverses the edges within its
block (``kernels``), and Spark resolves cross-block edges on a much smaller graph (``contraction``).
A history with too many concurrent branches is first split into its trunk and side branches (``trunks``).
Queries over many tips at once use an index that is built in the same way (``reachability``).
"""
