"""Text corpus preparation for language model training.

The operators take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``. Those
that annotate documents preserve all rows and columns, except that an output column overwrites an
input column of the same name. Invalid UTF-8 bytes are read as U+FFFD. Nothing else in the library
depends on this package.
"""
