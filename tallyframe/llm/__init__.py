"""Operators that prepare text corpora for training: sanitising, filtering, de-duplicating, mixing and sharding."""
