"""Preparation of text corpora for training language models, as Spark jobs.

Every module works on DataFrames of documents, pages or conversations:
classifiers, near-duplicate groups, benchmark decontamination, mixing to
target weights, chat formatting, fingerprints, licence notices, main-text
extraction and token records.  Nothing else in the library imports this
subpackage.
"""
