"""Operators for preparing language-model training text with Spark.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder.  Nothing else in the library imports this
package.
"""
