"""Numbers in JSON text, kept as they are written.

Spark's JSON functions read numbers as values, so ``1.50`` comes back as ``1.5``
and ``1e3`` as ``1000.0``.  Here every number outside a string is first turned
into a marked string, which they leave alone, and turned back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\ue000"              # a private character that starts the marked strings
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# What lies between two numbers: other text and whole strings.
BETWEEN = r'[^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+'


def mark_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings; text that is no JSON stays none."""
    return F.regexp_replace(text, rf"(?s)\G({BETWEEN})({NUMBER})(?=[\s,\]\}}]|$)", f'$1"{MARK}$2"')


def restore_numbers(text: Column) -> Column:
    """JSON text, or the text of one value, with marked strings as numbers again."""
    return F.regexp_replace(F.regexp_replace(text, f'"{MARK}({NUMBER})"', "$1"), f"^{MARK}(?={NUMBER}$)", "")
