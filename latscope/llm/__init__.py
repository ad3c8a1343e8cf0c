"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.

language_id        byte convolutional network that names a text's language
syncmers           positional document fingerprints from closed syncmers
neighbours         approximate nearest vectors by collision counting
near_duplicates    classes of near copies by order MinHash and alignment
chat               event logs of conversations folded into chat transcripts
pseudonyms         keyed, format-preserving replacement of personal data
toxicity           toxic documents and the sentences that make them so
packing            documents packed into fixed-length training sequences
language_model     a gated recurrent language model that scores documents
mixing             sources mixed to target weights with exact budgets
"""
