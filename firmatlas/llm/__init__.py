"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

==================  ==========================================================================
``extraction``      main-content extraction from web pages, using boosted trees over elements
``language``        document and span language detection, using Viterbi over word scores
``quality``         rule-based quality scoring, implemented as Spark expressions
``lm_scoring``      text probability scoring with a log-bilinear language model
``winnowing``       positional fingerprints guaranteed to detect every long shared passage
``jaccard``         exact similarity join and clustering of documents by word shingle sets
``repeats``         deduplication of long repeated byte strings, using run-length indexes
``postings``        phrase and proximity search, and benchmark contamination detection
``token_files``     writing and reading token ids in Simple-8b encoded files
``packing``         training batches built from length buckets that minimize padding
``periodic_runs``   detection of periodic word repeats, using extension queries on a grammar
``url_filter``      rule-based URL filtering, with character models for unmatched URLs
``prefix_trie``     shared conversation prefixes, using union-find over sorted neighbours
==================  ==========================================================================

``queries`` applies each of them to a directory of tables.
"""
