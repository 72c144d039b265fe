"""Operators that turn a web crawl into training data for language models.

They cover filtering (``language``, ``quality``, ``licenses``), near-duplicate removal (``near_duplicates``,
``vector_duplicates``), vector search (``learned_index``), data mixing and sequence packing (``mixing``, ``packing``),
and corpus file I/O (``warc``, ``capture_index``, ``token_counts``). ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
