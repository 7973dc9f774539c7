"""Operators for preparing language model training data from a web crawl.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns pass through
unchanged, except that an output column overwrites an input column of the same name.
"""
