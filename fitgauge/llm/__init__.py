"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tie-breaker.
* Rows with the same ``doc_id`` and ``text`` count as one document, and each receives its result.
* Empty input produces empty output.
* Other columns may have any name. An output column overwrites a passthrough column of that name.

Intermediate tables are checkpointed to ``spark.checkpoint.dir``, so losing an executor reruns only
that executor's tasks. Nothing else in the library imports this package.
"""
