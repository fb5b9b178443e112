"""Operators for preparing text corpora: tokens, packing, shards, duplicates, language, personal data, scores."""
