"""Preparation of language-model training data: cleaning, deduplication, mixing and sharding.

Every operator takes and returns DataFrames. Intermediate tables are written
to the session's shared checkpoint folder, so a lost executor costs a re-read
and never a wrong result.
"""
