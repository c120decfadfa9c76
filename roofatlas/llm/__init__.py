"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, packing and token files.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``; `queries` applies each of them to a
source directory. Nothing else in the package depends on this subpackage.
"""
