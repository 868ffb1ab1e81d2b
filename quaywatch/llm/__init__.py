"""Text corpus preprocessing for model training: filtering, deduplication, redaction, packing and file formats.

Operators take a DataFrame with `doc_id` and `text` and read no other columns unless documented, so extra
columns may have any name. Null text is treated as empty, and empty input produces empty output. Each
operator documents how it handles null and duplicate IDs. Nothing else in quaywatch imports this package.
"""
