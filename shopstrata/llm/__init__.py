"""Text and vector preparation for model training: filtering, deduplication, mixing and packing.

Document operators take a DataFrame with `doc_id` and `text`, plus `lang` or `source` where
documented. Other columns, regardless of name, are ignored or passed through unchanged by functions
that return documents. Null text is treated as empty, and empty input produces an empty result.
"""
