"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads the columns ``doc_id`` (an integer) and ``text``
and ignores all others, regardless of name. Null text is treated as an empty string, and empty
input produces an empty result. Filters preserve all input columns.
"""

from wickwork.session import register_module_by_value

register_module_by_value(__name__)
