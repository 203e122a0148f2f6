"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

``jobs`` applies each operator to the tables in an input directory. Nothing else in the library imports this package.
"""
