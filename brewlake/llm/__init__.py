"""Operators that turn crawled documents into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder, and ``corpus_pipeline`` at the top of the
repository chains five of them.
"""
