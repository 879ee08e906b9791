"""Operators that prepare text, web pages and vectors as training data.

Functions that run inside tasks are shipped by value, so executors need the
installed third-party packages but not this one.
"""

from tripwire.session import ship_with_tasks

ship_with_tasks(__name__)
