"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string
``text``. They read only their documented columns, so other columns may have any name. Null text
is treated as empty, documents are processed in full, and empty input produces an empty result.
"""
