"""Reason codes: evaluate every rule in one projection, then pick or explode hits.

A rule is a pair (boolean Column, code).  Rules are evaluated side by side in
a single pass instead of one filtered copy of the data per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, str]


def _hit(pred: Column, code: str) -> Column:
    return F.when(F.coalesce(pred, F.lit(False)), F.lit(code))


def first_code(rules: Sequence[Rule]) -> Column:
    """The code of the first rule that holds, else NULL."""
    expr = None
    for pred, code in rules:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr if expr is not None else F.lit(None).cast("string")


def all_codes(rules: Sequence[Rule]) -> Column:
    """Array of the codes of every rule that holds, repeats kept."""
    return F.filter(F.array(*[_hit(p, c) for p, c in rules]), lambda x: x.isNotNull())


def distinct_codes(rules: Sequence[Rule]) -> Column:
    """Array of the distinct codes of the rules that hold."""
    return F.array_distinct(all_codes(rules))
