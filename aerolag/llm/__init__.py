"""Preparation of text corpora for training: rules, near duplicates, privacy, mixing, packing, search."""
