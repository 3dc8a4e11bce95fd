"""Operators that prepare a text corpus for training language models.

A document is a row with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite input columns of the same name and pass all others through. The rest of the library
does not depend on this subpackage.
"""
