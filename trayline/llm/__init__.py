"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Nothing else in the package depends on this subpackage.

The operators read ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``, and share these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, and an empty input produces an empty result.
- Other columns never affect the result. An operator that adds columns overwrites existing columns
  with the same names and passes the rest through.
"""
