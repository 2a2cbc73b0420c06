"""Operators that turn a raw text corpus into training data for language models.

Unless stated otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``:

- Null text is treated as empty. Texts are always processed whole, so task memory is proportional
  to the longest text.
- Reports ignore extra columns, regardless of name. Filters pass them through unchanged.
- Ids may be null or duplicated. Such documents are identified by their id and text together.
- The input may be evaluated more than once, so it must be deterministic.

Nothing else in the library imports this package.
"""
