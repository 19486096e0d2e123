"""Preparing text corpora for language-model training: filtering, language
identification, deduplication, decontamination, scoring, tokenising, packing
and sharding. Each module holds one operator (DataFrame in, DataFrame out) and
a job that applies it to the ``documents`` or ``pages`` table of a folder."""
