"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with an integer `doc_id` column and a `text` column, and share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
- Other columns never affect the result, whatever their names. Operators that filter or rewrite pass them through.
- "Earlier" means a smaller id. Null ids sort last, and ties are broken by a hash of the text.
- Rows with the same id and text are treated as one document and get the same result.
- Empty input produces an empty result with the usual schema.
"""
