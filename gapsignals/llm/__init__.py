"""Corpus preparation for LLM training: filtering, deduplication, data mixing and tokenisation.

Operators are DataFrame-to-DataFrame transforms. Documents have `doc_id` and `text` columns. An
operator that adds columns replaces input columns of the same name and passes all others through.
`queries` runs each operator on a data directory. Nothing else in the library imports this package.
"""
