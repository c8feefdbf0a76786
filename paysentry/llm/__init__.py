"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator: a general function over DataFrames, and a thin
job that reads a folder of tables and applies it to a whole table.

  toxicity        string-kernel classifier for insults, also disguised ones
  quality         document-quality classifier from text statistics
  archive         WARC records with each payload stored once
  fingerprints    SimHash fingerprints and search within a Hamming radius
  mixing          mixing sources to target weights
  chat            chat template with an exact way back to the turns
  exact_dedup     exact copies
  ngram_join      near copies by shingle-set similarity
  pieces          SentencePiece encoding and decoding
  pseudonyms      format-preserving pseudonyms for personal data
  whitening       principal components of embeddings with unit variance
  licenses        licenses named or quoted in texts
  vector_codes    short codes for embeddings
"""
