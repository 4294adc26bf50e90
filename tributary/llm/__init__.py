"""Operators that prepare training text at scale: language identification, near-duplicate
removal, benchmark decontamination, secret removal, language-model scores, tokenising,
packing, web archives, page text and exact vector search.

Nothing else in the library imports this package; it uses only general helpers of the library.
"""
