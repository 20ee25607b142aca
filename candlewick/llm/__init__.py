"""Preparing text corpora for language-model training: deduplication, language
identification, quality rules, archives, extraction, decontamination, packing."""
