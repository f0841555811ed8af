"""Jobs that prepare large text collections for language-model training.

Each module holds one operator: a function that takes DataFrames and
returns DataFrames, with its own options.  ``jobs`` applies the operators
to a folder of tables.
"""
