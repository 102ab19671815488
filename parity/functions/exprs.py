"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Column helpers that use an argument several times would otherwise copy (and
    re-evaluate) the whole argument expression at every use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
