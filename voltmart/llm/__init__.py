"""Text corpus preparation for language model training: counting, cleaning, deduplication, formatting and mixing.

Unless otherwise documented, ``docs`` is a DataFrame with an integer ``doc_id`` and a string ``text`` column.
Both are nullable and may contain duplicates. Nothing else in the library imports this package.
"""
