"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- texts are never truncated, so the task processing the longest one needs up to about 100 times its size in memory;
- IDs may be null or duplicated, and null IDs sort last;
- reports return one row per input row and only their own columns, so extra input columns may have any name;
- filters and rewrites pass all other columns through unchanged, regardless of their names.
"""
