"""Operators that prepare text for training language models, and the jobs that apply them.

Each operator module takes and returns DataFrames and can be used on its own; ``jobs``
applies them to the tables of a folder.
"""
