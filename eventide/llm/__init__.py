"""Operators that prepare text corpora for training language models, one module per operator.

Each module has a general operator on DataFrames and a job function of ``(spark, data_dir)`` that
applies it to a whole table. A null text counts as an empty one unless a docstring says otherwise.
"""
