"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with the columns `doc_id` and `text`. Operators that annotate documents
append their columns to the input, overwriting any existing columns with the same names. Nothing
else in the library depends on this package.

    operator           helper modules
    quality            text_statistics, robust_scatter
    jaccard_join       shingles, token_groups
    boilerplate
    licences           licence_notices
    language           lattice
    packing            tokens
    sentence_pieces    normaliser
    shards             tokens, feistel
    vector_search
    context_mixing     bit_predictors, context_tables, mixer, tallies, unigrams

The shared modules are `tasks` (running array code in Spark), `texts` and `arrays` (text batches as
arrays) and `memo` (per-word memoisation). `queries` runs each operator on a data directory.
"""
