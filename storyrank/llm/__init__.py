"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents and the query that
applies it to a folder of tables.  Operators take the names of the key and text
columns, ignore every other column unless asked to carry it, and treat a null
text as empty.
"""
