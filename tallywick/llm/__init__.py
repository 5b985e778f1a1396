"""Prepare text for training language models: filter, deduplicate, decontaminate and pack it.

Document operators require ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. *Lines* are delimited by line feeds.
- A document is *earlier* than another if it has a lower ``doc_id``. Null ids sort last, and ties
  are broken by a hash of the text.
- Rows with the same id and text are treated as one document, and each receives the same result.
- When input columns are passed through, output columns overwrite any with the same name.
- Empty input produces empty output.
"""
