"""Preparation of text corpora for language-model training.

Each module holds one operation on whole tables: filtering (``toxicity``, ``url_rules``),
deduplication (``exact_copies``, ``simhash``, ``repeated_passages``), ``extraction`` of
the main text of web pages, replacement of ``personal_data``, ``mixing`` of sources,
``packing`` into training sequences, mining of ``phrases``, and for embeddings
nearest-neighbour search (``neighbours``), near copies (``vector_copies``) and
compression (``vector_codes``).
``jobs`` applies them to the tables of a folder.
"""
