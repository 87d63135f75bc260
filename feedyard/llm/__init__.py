"""Preparing text for language-model training: filters, near-duplicates, mixing, tokens and scores.

Every operator takes DataFrames and parameters and returns DataFrames. Beside each
operator stands a ready-made job over a folder of named Parquet tables.
"""
