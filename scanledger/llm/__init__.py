"""Prepare a text corpus for training language models: label, filter, deduplicate, tokenize, pack and archive it.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns
pass through, unless overwritten by an output column of the same name. Nothing else in the
library depends on this package.
"""
