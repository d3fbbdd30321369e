"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated.
- Every input row gets its own result, including duplicate rows and rows with null IDs.
- Empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, except that output columns overwrite any with the same name.
"""
