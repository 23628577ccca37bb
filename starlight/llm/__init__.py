"""Operators for preparing text corpora as training data.

Each module holds one operator with its general interface and the job that
applies it to a folder's ``documents`` table.
"""
