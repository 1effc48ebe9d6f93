"""Operators that prepare text for training language models.

Each operator takes DataFrames with at least an id and a text column and
works on whole texts. Heavy text work runs in Arrow batches inside Spark
tasks (:mod:`ledgerline.llm.packed`); Spark does the partitioning, the
shuffles and the joins. :mod:`ledgerline.llm.jobs` applies the operators to a
folder of tables.
"""
