"""Generic ``DataFrame -> DataFrame`` operators.

They take column names as arguments and know nothing of arrivals; the
``plans`` package composes them into the warehouse and its analyses.
"""
