"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the stored ``documents``, ``pages`` and ``embeddings``
tables, and ``corpus_pipeline`` at the top of the repository chains five of them.
"""
