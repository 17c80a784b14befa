"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from listening_enrich.session import register_pickle_by_value

register_pickle_by_value(__name__)
