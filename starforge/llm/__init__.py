"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator over DataFrames: language identification,
near-duplicate search, repeated-passage removal, source mixing, sequence
packing, licence scans, nearest neighbours, token counts and language-model
scores. `queries` applies them to whole tables.
"""
