"""Operators that prepare text and embeddings for LLM training. The rest of the library does not depend on them.

Documents have the columns ``doc_id`` (bigint) and ``text``; embeddings have ``vec_id`` (bigint) and ``embedding``.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, even if its ID is null or duplicated;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, regardless of name. Added columns overwrite existing ones of the same name.
"""
