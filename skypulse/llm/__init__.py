"""Operators that turn raw text, pages and vectors into training data for language models.

    words          word splitting and hashing over whole Arrow columns
    packing        sum-of-squares packing of tokenised documents into fixed windows
    hmm            hidden Markov language model: Baum-Welch training and exact likelihoods
    neighbours     hierarchical k-means tree with best-bin-first search
    archives       WARC records in ZIP packages, written and range-read
    licences       exact set-similarity join of text blocks with licence templates
    contamination  benchmark n-grams found in, and removed from, training text
    near_dups      MinHash LSH forest with exact confirmation and components
    toxicity       convolutional text classifier
    sharding       permutation-filled lookup table for shard placement
    pii            personal data behind homoglyphs, spelled digits and at/dot disguises
    jobs           the jobs over a folder of tables, each `(spark, data_dir) -> DataFrame`
"""
