"""Operators that prepare text corpora for training language models.

Every operator takes a table of documents (an id and a text column; other columns are
ignored or passed through) and returns a DataFrame.  Work is split by Spark: tasks hold
Arrow batches or bounded blocks of documents, never a whole group or table.
"""
