"""Operators that prepare large text corpora for training language models.

``tokens`` counts and encodes tokens, ``huffman`` stores token ids, ``packing``
fills training sequences, ``mixing`` weighs sources, ``simhash`` and ``spotsigs``
find near copies, ``quality``, ``toxicity`` and ``language`` score documents,
``vectors`` searches embeddings. ``queries`` applies each to the tables of a folder.
"""
