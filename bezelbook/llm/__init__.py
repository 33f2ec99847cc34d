"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. All operators follow these conventions:

- Each row is a separate document, even if its id is null or duplicated.
- Null text is treated as empty, and text is never truncated.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Intermediate tables are written to the shared checkpoint directory, so losing an executor only
  reruns that executor's tasks.
"""
