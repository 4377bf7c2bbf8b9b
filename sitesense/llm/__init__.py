"""Preparation of language-model training text: token counts, licence scans,
page extraction, decontamination, near-duplicate and repeated-passage removal,
web archives, quality rules, token files and sequence packing.

Every operator takes and returns DataFrames. The functions of
``(spark, tables_dir)`` in each module apply an operator to its whole table."""
