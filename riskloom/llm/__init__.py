"""Corpus preparation for language model training: filtering, deduplication, scanning, scoring, search and mixing.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text`, and follow these rules:

* Other columns are ignored, regardless of name. Operators that return documents pass them through unchanged.
* Null text is treated as empty, and long text is never truncated.
* Every input row produces an output row, even if its id is null or duplicated. Empty input produces empty output.
* Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
