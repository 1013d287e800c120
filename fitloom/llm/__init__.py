"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization and chat formatting.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read only the columns
they specify, so other columns can have any name. The rest of the library does not depend on this package.
"""
