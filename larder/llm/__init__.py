"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and a ``*_query(spark, data_dir)`` that applies it to the stored tables.  An
operator reads only the columns it names and returns only its own, so further
columns of its input, whatever they are called, neither disturb it nor pass
through.
"""
