"""Jobs that prepare a text corpus for language-model training.

Each operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies them
to the corpus tables of a folder. Nothing else in the library depends on this subpackage.
"""
