"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of tables and returns compact per-document results.
"""
