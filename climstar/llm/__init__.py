"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator and, at its end, the ``*_job`` function that
applies it to a whole table of a source folder: exact and near duplicates,
tokenisation and packing, vector search, web archives, main-text extraction,
sharding, toxicity and licence notices. Nothing outside this subpackage
imports it.
"""
