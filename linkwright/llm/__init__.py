"""Text preparation for language model training: filtering, deduplication, mixing, search and tokenization.

Documents are DataFrames with `doc_id` and `text` columns. Row-wise operators return the input rows with their
results as additional columns, replacing any existing columns with the same names. Nothing else in the
library depends on this package.
"""
