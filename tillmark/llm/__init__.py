"""Prepare text corpora for language model training: identify, deduplicate, score, archive, mix and pack."""
