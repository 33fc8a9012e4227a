"""Prepare text corpora for LLM training: filtering, deduplication, tokenization and data layout."""
