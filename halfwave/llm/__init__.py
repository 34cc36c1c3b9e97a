"""Operators that prepare a text corpus for training a language model.

They share these conventions:

- A document has a ``doc_id`` and a ``text``. Null text is treated as an empty string.
- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- An operator that adds columns passes all others through. An input column with the same name as an
  added column is replaced.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared ``spark.checkpoint.dir``, and all randomness is
  hash-based, so a lost task can be retried with the same result.
"""
