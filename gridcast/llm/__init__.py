"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; none of
them collects documents, links or fingerprints on the driver. ``jobs`` holds
the named queries over a folder of tables.
"""
