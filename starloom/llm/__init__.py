"""Text corpus preprocessing for language model training.

Documents have the columns ``doc_id`` and ``text``; mixing also reads ``source``. All operators treat
null text as empty, return an empty result for empty input and ignore columns they do not reference.
When input columns are passed through, an output column overwrites an input column of the same name.
"""
