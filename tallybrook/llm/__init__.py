"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames; `queries` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)
