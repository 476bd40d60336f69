"""Preparing text corpora for language-model training: cleaning, deduplication, mixing and packing.

Every module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder.
"""
