"""The parsing and key rules as DuckDB SQL text, for checking Spark results independently.

Each function returns a SQL expression over the given SQL expression.  They state the
same rules as the Spark column functions in this package, written from their definitions
rather than from Spark, so a DuckDB query built from them is an independent statement of
what a Spark query must return.
"""

from __future__ import annotations

_M32 = "4294967296"


def _bind(expr: str, var: str, body: str) -> str:
    """Evaluate `body` with `var` bound to `expr` once (DuckDB has no let)."""
    return f"(list_transform([{expr}], lambda {var}: {body}))[1]"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & 4294967295)"


def _mul(x: str, c: int) -> str:
    return f"(({x})::HUGEINT * {c} % {_M32})::BIGINT"


def _byte(i: str) -> str:
    return f"(('0x' || substr(_hx, 2 * ({i}) + 1, 2))::BIGINT)"


def k(x: str) -> str:
    """Spark's 32-bit Murmur3 string hash, seed 42, as DuckDB SQL; NULL gives 42.

    Words are 4-byte little-endian; each byte after the last whole word is mixed as a
    word of its own, sign-extended, which is where Spark departs from standard Murmur3.
    """
    hx = f"hex(encode({x}))"
    n = f"octet_length(encode({x}))"
    word = (
        f"({_byte('4*_i')} + {_byte('4*_i+1')} * 256 + {_byte('4*_i+2')} * 65536"
        f" + {_byte('4*_i+3')} * 16777216)"
    )
    tail = f"(CASE WHEN {_byte('_j')} >= 128 THEN {_byte('_j')} + 4294967040 ELSE {_byte('_j')} END)"
    words = (
        f"list_concat([42::BIGINT], list_transform(range(0, _n // 4), lambda _i: {word}),"
        f" list_transform(range((_n // 4) * 4, _n), lambda _j: {tail}))"
    )
    k1 = _mul(_rotl(_mul("_w", 0xCC9E2D51), 15), 0x1B873593)
    mixed = f"(({_rotl('xor(_h, ' + k1 + ')', 13)}) * 5 + 3864292196) % {_M32}"
    folded = f"list_reduce({words}, lambda _h, _w: {mixed})"
    f1 = _bind(folded, "_a", f"xor(_a, _n)")
    f2 = _bind(f1, "_b", "xor(_b, _b >> 16)")
    f3 = _bind(f2, "_c", _mul("_c", 0x85EBCA6B))
    f4 = _bind(f3, "_d", "xor(_d, _d >> 13)")
    f5 = _bind(f4, "_e", _mul("_e", 0xC2B2AE35))
    f6 = _bind(f5, "_f", "xor(_f, _f >> 16)")
    signed = _bind(f6, "_g", "(CASE WHEN _g >= 2147483648 THEN _g - 4294967296 ELSE _g END)::INTEGER")
    body = _bind(hx, "_hx", _bind(n, "_n", signed))
    return f"(CASE WHEN ({x}) IS NULL THEN 42 ELSE {body} END)"


def d(x: str) -> str:
    """Text as a double; surrounding blanks ignored, junk NULL."""
    return f"TRY_CAST(trim(CAST({x} AS VARCHAR)) AS DOUBLE)"


def i(x: str) -> str:
    """Text as a double truncated toward zero; NaN 0, overflow clamped, junk NULL."""
    v = d(x)
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN 0"
        f" WHEN {v} >= 2147483647 THEN 2147483647 WHEN {v} <= -2147483648 THEN -2147483648"
        f" ELSE CAST(trunc({v}) AS INTEGER) END)"
    )


def dt(x: str) -> str:
    """Date of the leading yyyy-MM-dd or yyyy-MM (day 1) followed by nothing, space or T."""
    head = f"regexp_extract(CAST({x} AS VARCHAR), '^([0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?)([ T][\\s\\S]*)?$', 1)"
    full = f"(CASE WHEN length({head}) = 7 THEN {head} || '-01' ELSE {head} END)"
    return f"(CASE WHEN {head} = '' THEN NULL ELSE TRY_CAST({full} AS DATE) END)"


def b(x: str) -> str:
    """Trimmed text in any case: t/true/y/yes/1 true, f/false/n/no/0 false, else NULL."""
    t = f"lower(trim(CAST({x} AS VARCHAR)))"
    return (
        f"(CASE WHEN {t} IN ('t', 'true', 'y', 'yes', '1') THEN TRUE"
        f" WHEN {t} IN ('f', 'false', 'n', 'no', '0') THEN FALSE ELSE NULL END)"
    )


def season(date_expr: str) -> str:
    """Season year of a date: July 1 of s to June 30 of s + 1."""
    return f"(CAST(year({date_expr}) AS INTEGER) - CASE WHEN month({date_expr}) < 7 THEN 1 ELSE 0 END)"


def round2(x: str) -> str:
    """Round half up to 2 places on the shortest decimal text of the double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def latest_greatest(table: str, keys: list[str], columns: list[str], where: str = "TRUE") -> str:
    """Per key, the greatest row of the key's latest drop: a DuckDB subquery."""
    order = ", ".join(["drop_date DESC"] + [f"{c} DESC NULLS LAST" for c in columns if c not in keys])
    part = ", ".join(keys)
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part}"
        f" ORDER BY {order}) AS _rn FROM {table} WHERE {where}) WHERE _rn = 1)"
    )
