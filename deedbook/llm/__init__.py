"""Text corpus preprocessing for language model training.

Unless noted otherwise, operators take DataFrames with an integer ``doc_id`` and a string ``text`` column. Both may
contain duplicates and nulls, and other columns may have any name. ``jobs`` applies each operator to the tables in a
directory. Nothing outside this package depends on it.
"""
