"""Preparing text for language-model training: filters, near-duplicate and
repeated-text removal, mixing, tokenizing, scoring and search over documents.

Every module is one operator with its own general interface;
``botwatch.llm.jobs`` applies them to the tables of a data folder.
"""
