"""Text preprocessing for language model training: scoring, filtering, deduplication, search and packing.

Nothing else in the library depends on this package. The operators take and return DataFrames;
``queries`` applies them to a directory of tables.
"""
