"""Preparing text corpora for language-model training.

Operators for filtering, deduplicating, decontaminating, scanning, mixing and
formatting documents. Each works on Spark DataFrames of any size and returns
one row per input document; rows are told apart by a row number given on
arrival, so null or repeated document ids stay separate rows.
"""
