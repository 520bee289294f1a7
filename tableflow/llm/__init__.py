"""Operations that prepare text corpora for training language models.

Each module holds one operation with its own interface (DataFrames in, DataFrames or files out) and a
``*_table`` function of (spark, data_dir) that applies it to the folder's ``documents`` table.
"""
