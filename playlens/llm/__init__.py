"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or web pages); ``jobs`` applies
them to whole tables. Operators name the id and text columns they read and ignore every
other column, so extra columns never clash with the ones they return.
"""
