"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, tokenization and sharding.

Operators take and return DataFrames. *Documents* have an integer ``doc_id`` and a string ``text``. A *word* is a
sequence of characters delimited by ASCII whitespace. Unless documented otherwise, an operator

* returns one row per input row, including duplicates, and no rows for empty input;
* processes text of any length without truncation, and treats null text as an empty string;
* passes other columns through, except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
