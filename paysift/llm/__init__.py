"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, an operator preserves all input rows and columns, adds its result columns (overwriting
any with the same name), treats null text as an empty string, and returns an empty DataFrame for
empty input.
"""

from paysift.workers import register_pickle_by_value

register_pickle_by_value(__name__)
