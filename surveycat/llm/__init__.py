"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
conversations; ``queries`` applies them to whole input folders.
"""
