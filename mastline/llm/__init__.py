"""Prepare language model training data from a web crawl or a document table.

=====================  =====================================================================
``host_quality``       per-host rule failure rates, with shrinkage towards the corpus rate
``language_id``        language identification with error-correcting output codes
``near_duplicates``    near-duplicate clustering with min-max hashing
``decontamination``    benchmark contamination detection with a positional inverted index
``toxicity``           compression-based toxicity classification with two dictionaries
``personal_data``      PII detection (addresses, numbers, keys) with regex and boosted trees
``main_text``          main content extraction from web pages by DOM tree scoring
``warc``               WARC archives with duplicate payloads stored as revisit records
``packing``            packing of one token stream into fixed-length training sequences
``token_files``        entropy-coded token files
``byte_pairs``         byte-pair encoding and decoding, with exact appends and edits
``clustering``         exact k-means on a vector-approximation file
``divergence``         divergence between a language's sources, via hash-consed count trees
=====================  =====================================================================

Documents have an integer ``doc_id`` and a ``text`` column; pages have ``page_id``, ``url`` and ``html``.
Operators read only the columns they specify, so other columns can have any name. Invalid UTF-8 bytes
are decoded as U+FFFD.
"""
