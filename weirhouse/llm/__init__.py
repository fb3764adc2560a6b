"""Prepare text for training language models: extract, filter, deduplicate, scan and mix a corpus.

Every operator takes DataFrames and the names of the columns to use. Unless documented otherwise, it returns each
input row once with all its columns, and added columns overwrite input columns of the same name.
"""
