"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (DataFrames and column names in, a
DataFrame out) and one job of ``(spark, data_dir)`` that applies it to a whole table:

- ``bpe``: exact byte-pair encoding and decoding through a compiled lexicon of frequent words
- ``training_order``: token sequences written in a keyed random order as fixed-stride shards
- ``simhash``: groups of near-duplicate documents by fingerprint distance
- ``toxicity``: character n-gram classifier scaled by naive Bayes log-count ratios
- ``wrappers``: main text of web pages through page templates inferred per host
- ``code_search``: exact nearest neighbours of binary codes
- ``exact_dedup``: exact duplicates by length, prefix hash and full hash
- ``sharding``: shards that all carry the source mixture of the corpus
- ``packing``: token sequences filled under several limits at once
- ``language``: language of documents, also of mixed-language ones
- ``rank_merging``: byte-level BPE by merge ranks, also for very long words
- ``hard_negatives``: rows of another label that score nearly as high as a positive
- ``alignment``: which tokens of two tokenizers cover the same text
"""
