"""Operators that prepare documents for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them with
production settings to the tables of a data folder.
"""
