"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`retailcycle.llm.runs` applies
them to a data folder.  Nothing outside this package imports it.
"""
