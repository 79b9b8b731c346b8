"""Preparation of training text for language models: cleaning, de-duplication, labelling and packing.

Each module holds one operator with a general interface (a DataFrame in, a DataFrame out) and
a job ``job(spark, table_folder)`` that applies it to the whole ``documents`` or ``pages`` table.
"""
