"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder. Rows with a null text are treated
as empty texts unless a docstring says otherwise.
"""
