"""Training-data operators: deduplication, language identification, scans, extraction, encoding.

Each module works on tables of texts with an id column and documents what it does with
null, empty and repeated rows. Columns it does not need are never read.
"""
