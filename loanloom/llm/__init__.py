"""Text corpus preparation for language-model training.

- ``html_text`` and ``warc``: main-text extraction and content-addressed archiving of web pages.
- ``quality`` and ``toxicity``: classifiers trained from a table of labels.
- ``near_duplicates``, ``decontamination`` and ``surrogates``: deduplication, benchmark leakage and PII handling.
- ``neighbours``: nearest-neighbour search over embeddings.
- ``sharding`` and ``packing``: balanced sharding and training sequence packing.
- ``queries``: entry points that run each of these on a directory of tables.

Nothing outside this subpackage depends on it.
"""
