"""Preparing text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder.
"""
