"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and archiving.

Each module implements one DataFrame operator, and ``queries`` applies them to the tables in a data folder. Nothing else
in the library depends on this package.
"""
