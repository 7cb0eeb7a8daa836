"""Operators that transform a raw corpus into training data for language models.

Conventions shared by all operators:

- A word is a sequence of characters other than ASCII whitespace. Null text is treated as empty.
- Columns that an operator does not use pass through unchanged, and an output column overwrites an
  input column of the same name.
- Intermediate tables are checkpointed to the directory set by ``spark.checkpoint.dir``, so losing
  an executor only requires rerunning its tasks.
"""
