"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a ready-made job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table of a corpus folder.
"""
