"""Preparing text corpora for language-model training: filtering, deduplication,
redaction, mixing, packing and formatting, as DataFrame jobs.

``jobs`` holds the runnable jobs, taking (spark, folder of tables). Each operator
has a module of its own and works on any DataFrame with the columns it names.
"""
