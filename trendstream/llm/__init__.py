"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to
a folder of tables: exact vector search, near-duplicate grouping, URL
filtering, boilerplate lines, benchmark decontamination, packing, language
model scoring, toxicity, personal data and repeated passages.
"""
