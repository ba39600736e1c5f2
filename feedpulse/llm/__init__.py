"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`feedpulse.llm.queries` applies them to
the stored tables.
"""
