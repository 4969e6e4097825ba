"""Preparing text corpora for language-model training: sharding, deduplication,
language identification, decontamination, tokenization and secret scans."""
