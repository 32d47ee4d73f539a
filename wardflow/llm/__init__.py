"""Preparation of training text: near-duplicate and substring removal, boilerplate
lines, toxicity, benchmark leaks, chat records, tokenisation, vector search and sharding.

Operators take DataFrames and return DataFrames; ``queries`` applies each of them
to the tables of a folder.
"""
