"""Operators that turn a table of raw documents into language-model training data.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; :mod:`litcrawl.llm.jobs` applies them to the tables of a folder.
"""
