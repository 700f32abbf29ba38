"""Generic DataFrame operators: versioning, dense keys, joins and checks.

They take DataFrames and column names and know nothing about the sales model.
"""
