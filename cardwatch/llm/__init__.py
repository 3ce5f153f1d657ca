"""Preparation of text corpora for training language models, as Spark jobs over document tables.

Each module holds one operator and the report functions that apply it to a folder of tables:

- ``quality_model``: histogram gradient-boosted trees that score document quality
- ``warc_fixity``: Merkle trees over WARC records that locate corrupted ranges between replicas
- ``simhash``: near-duplicate groups by SimHash fingerprints and pivot distance tables
- ``mixing``: a mix of sources to target weights by hash thresholds
- ``packing``: packing of token sequences by length patterns
- ``html_text``: layout-aware text of HTML pages
- ``host_rules``: quality rules judged per document and per host
- ``vector_search``: nearest neighbours by a permutation index
- ``line_dedup``: near-duplicate lines by deletion neighbourhoods
- ``token_store``: token files of directly addressable codes
- ``repetition``: passages that repeat themselves, by convolution of blocks
- ``personal_data``: personal data by patterns, checksums and context words
- ``importance``: documents that resemble a target corpus, by importance resampling

Nothing outside this package imports it.
"""
