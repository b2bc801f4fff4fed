"""DuckDB expressions used by the plain-SQL statements of the jobs.

Each job's result is also written as one plain SQL statement over the raw
``src_*`` tables; the tests run it in DuckDB and compare it with the Spark
result.  These helpers spell the shared parsing rules once.
"""

from __future__ import annotations


def int32(col: str) -> str:
    """TRUE when the text is an integer id fitting 32 bits; FALSE for NULL."""
    return f"coalesce(regexp_full_match({col}, '-?[0-9]+') AND TRY_CAST({col} AS INTEGER) IS NOT NULL, false)"


def int32_value(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


def decimal_value(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({col} AS DECIMAL(38,18)) END"
    )


def timestamp_value(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def decimal_places(col: str) -> str:
    return f"CASE WHEN strpos({col}, '.') > 0 THEN length({col}) - strpos({col}, '.') ELSE 0 END"


def longer(col: str, n: int) -> str:
    return f"coalesce(length({col}) > {n}, false)"


def rounded_ratio(num: str, den: str, places: int) -> str:
    """num / den (integers, den > 0) rounded to ``places``, halves away from zero, as DECIMAL(38,places)."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((2 * abs({num}) * {scale} + ({den})) // (2 * ({den}))) "
        f"AS DECIMAL(38,0)) * {1 / scale:.{places}f} END"
    )


def in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
