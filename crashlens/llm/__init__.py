"""Operators for preparing large text and vector collections as training data.

Each module holds one operator as functions over DataFrames, and the query
that applies it to the tables of a data folder. ``words`` and ``tables``
hold what several of them share.
"""
