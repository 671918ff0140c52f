"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` column and a `text` column.
Unless its docstring says otherwise:

- null text is treated as an empty string, and input text is never truncated;
- `doc_id` is nullable (nulls sort first) and need not be unique;
- other columns may have any name, but are overwritten by output columns of the same name;
- empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
