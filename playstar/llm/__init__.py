"""Operators of a training-data pipeline over a table of text documents.

Each module holds one operator: exact top-k search (``bitslice``), token
counts (``unigram``), quality rules (``quality``), language-model scoring
(``recurrent``), byte-pair encoding (``bytepair``), mixing of sources
(``mixing``), toxicity (``toxicity``), four kinds of deduplication
(``recompression``, ``bagminhash``, ``bwt``, ``prefixjoin``), periodic runs (``runs``)
and a Merkle manifest (``merkle``).  ``queries`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
