"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators take DataFrames and the names of their input columns. Operators that add columns preserve all others; an
existing column with the same name as an output column is overwritten, and no other names are reserved. Null text is
treated as empty. Where row identity matters, a *document* is an (id, text) pair: ids may be null or non-unique, and
duplicate rows get the same result.

Nothing else in the library depends on this package.
"""
