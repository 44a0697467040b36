"""Prepare a text corpus for training language models: deduplicate, filter, label and tokenize it.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
These guarantees apply to all operators, in addition to those in each operator's docstring:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect a result, regardless of their names and values. Operators that return a
  report omit them, and the ``drop_*`` filters pass them through unchanged.
* Results don't depend on row order or partitioning.
"""
