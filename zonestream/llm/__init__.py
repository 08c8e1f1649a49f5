"""Operators for preparing language-model training data: search, archives, filters,
deduplication, decontamination, scoring, counting and packing."""
