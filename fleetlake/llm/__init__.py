"""Preparing text corpora for language-model training.

Operators over a table of documents (an id and a text): quality rules, line
and near-duplicate removal, benchmark decontamination, licence and secret
scans, pseudonyms for personal data, language-model scoring, token output
and sequence packing. Each takes DataFrames and returns DataFrames.
"""
