"""Operators for preparing large text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``jobs`` runs
them over the tables of a folder.
"""
