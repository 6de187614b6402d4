"""Preparing a text corpus for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`salesfold.llm.jobs` runs them over a folder of corpus tables.
"""
