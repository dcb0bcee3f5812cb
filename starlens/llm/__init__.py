"""Preparing text corpora for training language models.

One module per job: quality filtering, near-duplicate and passage
de-duplication, benchmark decontamination, packing into token sequences, URL
rules, licence scans, fingerprints and WARC archives. Operators take a
DataFrame and the names of its columns; they read only those columns, so other
columns may be called anything. :mod:`starlens.llm.queries` applies each
operator to a folder of Parquet tables.
"""
