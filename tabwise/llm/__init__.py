"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and the job
that applies it to the ``documents`` or ``pages`` table of a folder:

* ``decontamination`` – passages of a benchmark found in documents
* ``tokens``          – byte-level BPE encoding and decoding
* ``lattice_lm``      – probability of a text over all its subword segmentations
* ``licenses``        – licences recognised by their sentences
* ``quality``         – an additive quality classifier with pair terms
* ``warc``            – web archives with a merged capture index
* ``exact_dedup``     – copies found by sorting contents
* ``sharding``        – contiguous shards of equal bytes
* ``simhash``         – near copies by fingerprints a few bits apart
* ``main_text``       – the article text of a web page
* ``spelling``        – words one edit apart, each led to its most frequent form
* ``alignment``       – how the tokens of two tokenizers correspond
* ``mixing``          – a mix of sources by their weights
"""
