"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames; ``queries`` applies them with
production settings to the tables stored under a folder.
"""
