"""Operators that prepare text corpora for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as empty, and texts are never truncated;
- a document is *earlier* than another if its id is smaller;
- rows that share an id are treated as duplicates of one document and get the same result;
- rows with a null id are never compared with others and pass through unchanged;
- other columns may have any name and are passed through or ignored;
- empty input produces an empty result with the usual schema.
"""
