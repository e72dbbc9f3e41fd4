"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames of documents, pages or
conversations. `hrlake.llm.jobs` runs them on a folder of Parquet tables.
"""
