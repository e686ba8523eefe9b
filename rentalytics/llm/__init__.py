"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and
``text`` and ignores further columns unless its docstring says otherwise.
A missing text counts as an empty one.  Each module ends with the job that
applies its operator to a folder of tables.
"""
