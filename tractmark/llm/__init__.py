"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. It requires ``tokenizers``, ``sentencepiece`` and
``xxhash``.

Document operators read the ``doc_id`` and ``text`` columns, which together form a composite key. Rows
with a null ID, or with the same ID but different text, are therefore treated as separate documents.
When an operator selects the "first" document, it orders by ID (nulls last) and then by a hash of the text.
"""
