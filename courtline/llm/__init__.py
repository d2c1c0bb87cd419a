"""Operators for preparing language-model training data at cluster scale.

Every operator takes DataFrames and column names, reads only the columns it is given (extra
columns never matter), and leaves partitioning and shuffling to Spark.
"""
