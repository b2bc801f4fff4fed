"""Reusable DataFrame operators of the cleansing jobs: dedup, key checks, coding."""

from tillroll.operators.dedup import drop_copies, keep_first
from tillroll.operators.keys import (
    any_per_key,
    count_per_key,
    evict_by_key,
    flag_keys,
    null_safe_join,
    code_repeated_keys,
)
from tillroll.operators.codes import (
    all_codes,
    distinct_codes,
    first_code,
)

__all__ = [
    "drop_copies",
    "keep_first",
    "any_per_key",
    "count_per_key",
    "evict_by_key",
    "flag_keys",
    "null_safe_join",
    "code_repeated_keys",
    "all_codes",
    "distinct_codes",
    "first_code",
]
