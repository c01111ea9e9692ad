"""Prepare text corpora for language model training.

Nothing else in the library imports this subpackage. All operators handle edge cases as follows,
and each documents any additional rules:

- Operators read only their documented columns, so extra columns never cause name collisions.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null id cannot be referenced and are dropped.
- Rows that share an id represent the same document. They are not flagged as duplicates of each
  other, and per-document results are repeated for each such row.
- Empty inputs produce empty results with the usual schema.
"""

from watchlake.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
