"""Preparing text corpora for language-model training: cleaning, deduplication, scanning and packing.

Every operator takes a DataFrame with an id and a text column, ignores its other
columns, and returns a DataFrame.  Tasks that leave Spark's own functions work on
bounded Arrow slices with NumPy; grouping, joining and sorting stay with Spark.
"""
