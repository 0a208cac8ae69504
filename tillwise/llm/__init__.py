"""Text preprocessing for language-model training: filtering, deduplication, decontamination, search and tokenization.

Each operator is a module of DataFrame functions; ``jobs`` binds them to the corpus tables. The rest of the library does
not depend on this package.

Unless documented otherwise, operators treat null text as empty, return an empty result for empty input and ignore
unused columns, regardless of their names. Per-document results include ``doc_id`` and ``text_hash``, which together
identify rows even when IDs are null or duplicated.
"""
