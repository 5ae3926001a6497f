"""Text preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Operators take a DataFrame of documents with a ``text`` column and an integer ``doc_id``. Additional columns
with any names are allowed. An output column overwrites any existing column with the same name.
Empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
