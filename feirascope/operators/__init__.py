"""Analyses implemented as DataFrame transformations.

Most take `by`, a sequence of segment columns. Without it they compute marketplace-wide results;
with it the same plan computes results for every segment at once.

They assume that orders, customers, products, sellers and translations have one row per key. Items,
payments and reviews may have duplicate and heavily skewed keys, so they are either aggregated
before a join or joined in a way that lets adaptive query execution split skewed partitions.
"""
