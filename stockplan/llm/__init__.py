"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames, returns a DataFrame and
keeps its work spread over the cluster.  `corpus_pipeline.py` at the top of the
repository chains several of them.
"""
