"""Operators that prepare text collections for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to whole tables.
Nothing outside this subpackage depends on it.
"""
