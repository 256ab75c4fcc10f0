"""Operators that prepare text corpora and embeddings as training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Vector operators take an integer
``vec_id`` and an ``embedding`` array. Extra columns are allowed. An operator returns only its own columns unless it is
documented as adding columns to the input, in which case it overwrites any input column with the same name.

Documents are never truncated. Each is one row, so task memory scales with the longest single text.
Nothing else in the library imports this package.
"""
