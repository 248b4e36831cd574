"""Operators for preparing language-model training data.

Each module holds one operator and the job that applies it to a stored table:
language-model scoring, token files, quality rules, web archives, exact top-k
search, sequence packing, similarity joins, sharding, sampled tokenization and
repeated-passage removal.
"""
