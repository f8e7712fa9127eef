"""Preparation of text corpora for language-model training: filters, deduplication, tokens and search.

Every operator takes and returns DataFrames; jobs.py applies them to the tables of a folder.
"""
