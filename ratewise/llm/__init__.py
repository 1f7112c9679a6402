"""Operators for preparing text corpora: sharding, deduplication, language
identification, tokenisation, packing, scoring, vector search and chat formatting."""
