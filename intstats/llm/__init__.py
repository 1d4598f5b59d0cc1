"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables ``documents``, ``pages``, ``labels``
and ``embeddings`` of a folder.  Nothing else in the library imports this
subpackage.
"""
