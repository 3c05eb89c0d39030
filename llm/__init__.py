"""Preparation of text for training language models, as Spark jobs.

Each module holds one operation as a function of DataFrames: quality rules and a quality
model, mixing sources, near-duplicate detection, toxicity, token counts, language
identification, packing, page text extraction, nearest-vector search, sampling towards a target,
repeated passages and secrets.  ``llm.jobs``
applies them to a folder of tables.
"""
