"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface over any DataFrame; ``jobs`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
