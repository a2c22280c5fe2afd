"""Operators that prepare text corpora for training language models; see this package's README.

Inputs have ``doc_id`` and ``text`` columns, or ``page_id``, ``url`` and ``html``. Null text is
treated as empty. Operators that add columns overwrite any of the same name and preserve the rest.
Texts are never truncated: long ones are processed in full, in memory proportional to their length.
"""
