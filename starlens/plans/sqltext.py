"""DuckDB SQL fragments for the reference SQL kept beside each analysis.

They spell out, in plain SQL, the same rules as ``starlens.functions``:
truncating integer division, exact half-away-from-zero rounding on 128-bit
integers, calendar differences and NULL-tolerant name concatenation.
"""

from __future__ import annotations


def int_div(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(({n}) AS BIGINT) // CAST(({d}) AS BIGINT) END)"


def int_avg(x: str) -> str:
    return int_div(f"sum({x})", f"count({x})")


def ratio2(n: str, d: str) -> str:
    hn = f"CAST(({n}) AS HUGEINT)"
    hd = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(sign({hn}) * sign({hd}) * "
        f"((200 * abs({hn}) + abs({hd})) // (2 * abs({hd}))) AS DOUBLE) / 100 END)"
    )


def pct2(n: str, d: str) -> str:
    return ratio2(f"100 * CAST(({n}) AS HUGEINT)", d)


def full_name(first: str = "first_name", last: str = "last_name") -> str:
    return f"concat({first}, ' ', {last})"


def month_start(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def year_diff(a: str, b: str) -> str:
    return f"(year({b}) - year({a}))"


def month_diff(a: str, b: str) -> str:
    return f"((year({b}) - year({a})) * 12 + month({b}) - month({a}))"


def day_diff(a: str, b: str) -> str:
    return f"date_diff('day', {a}, {b})"
