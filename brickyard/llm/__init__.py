"""Preparing text corpora for language-model training: duplicates, secrets, languages, mixtures, shards."""
