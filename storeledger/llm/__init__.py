"""Operators that prepare text for training language models.

Every module holds one operator over DataFrames of texts, and the job that
applies it to a folder of tables with production settings. Documents carry
``doc_id`` and ``text``; further columns pass through unless a docstring says
otherwise.
"""
