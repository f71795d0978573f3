"""Operators that turn a raw text corpus into training data for language models.

The rest of lintel does not depend on this package. ``lintel.llm.jobs`` applies each operator to a
stored table; the other modules work on any DataFrame.
"""

from lintel import errors
from lintel.session import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
