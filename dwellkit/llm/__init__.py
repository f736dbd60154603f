"""Training-data operators for text corpora: filtering, deduplication, mixing, tokens and packing.

Each module holds one operator with a DataFrame interface; ``queries``
applies them to whole tables.  Nothing outside this package imports it.
"""
