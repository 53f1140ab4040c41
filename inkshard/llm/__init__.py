"""Operators that prepare text corpora for training language models: near and
exact duplicate removal, language identification, quality rules, secret scans,
tokenisation, packing, chat formatting and nearest-neighbour search."""
