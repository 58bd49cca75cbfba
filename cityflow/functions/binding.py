"""Let bindings for evaluating a subexpression once and reusing the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``.

    Spark re-evaluates a repeated subexpression in each conditional branch. Passing the value as a
    lambda argument evaluates it once, however many times the body references it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. The Column API equivalent of ``let``."""
    return transform(array(value), lambda x: body(x))[0]
