"""The column rules of ``apothecary.functions`` as standard SQL text (DuckDB dialect).

Used to state, independently of the DataFrame code, what a query returns: each builder's
reference SQL is composed from these snippets and compared with the Spark result in tests.
"""

from __future__ import annotations

from apothecary.functions.text import WHITE_SPACE

_EDGE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")


def clean(x: str) -> str:
    return f"nullif(regexp_replace({x}, '{_EDGE}', '', 'g'), '')"


def yes_no(x: str) -> str:
    u = f"upper({clean(x)})"
    return f"(CASE WHEN {u} IN ('Y','YES','TRUE','1') THEN 'Y' WHEN {u} IN ('N','NO','FALSE','0') THEN 'N' END)"


def yes_no_bool(x: str) -> str:
    u = f"upper({clean(x)})"
    return f"(CASE WHEN {u} IN ('Y','YES','TRUE','1') THEN true WHEN {u} IN ('N','NO','FALSE','0') THEN false END)"


def _month(name: str, full: bool) -> str:
    names = ", ".join(f"'{m if full else m[:3]}'" for m in MONTHS)
    return f"nullif(list_position([{names}], lower({name})), 0)"


def _date(y: str, m: str, d: str) -> str:
    return f"try(make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT)))"


def _pivot(y2: str) -> str:
    return f"(CASE WHEN CAST({y2} AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST({y2} AS INT))"


def parse_dates(x: str) -> str:
    s = f"regexp_replace({clean(x)}, '^approved prior to[{WHITE_SPACE}]*', '', 'i')"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract(s, '^{pattern}$', {i})"

    iso = r"(\d{4})-(\d{1,2})-(\d{1,2})"
    us = r"(\d{1,2})/(\d{1,2})/(\d{4})"
    compact = r"(\d{4})(\d{2})(\d{2})"
    named = r"([A-Za-z]+) (\d{1,2}), (\d{4})"
    stamp = r"(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
    us2 = r"(\d{1,2})/(\d{1,2})/(\d{2})"
    dmy = r"(\d{1,2})-([A-Za-z]{3})-(\d{2})"
    body = " ".join([
        "CASE",
        f"WHEN regexp_full_match(s, '{iso}') AND {_date(g(iso, 1), g(iso, 2), g(iso, 3))} IS NOT NULL "
        f"THEN {_date(g(iso, 1), g(iso, 2), g(iso, 3))}",
        f"WHEN regexp_full_match(s, '{us}') AND {_date(g(us, 3), g(us, 1), g(us, 2))} IS NOT NULL "
        f"THEN {_date(g(us, 3), g(us, 1), g(us, 2))}",
        f"WHEN regexp_full_match(s, '{compact}') AND {_date(g(compact, 1), g(compact, 2), g(compact, 3))} IS NOT NULL "
        f"THEN {_date(g(compact, 1), g(compact, 2), g(compact, 3))}",
        f"WHEN regexp_full_match(s, '{named}') AND {_date(g(named, 3), _month(g(named, 1), False), g(named, 2))} IS NOT NULL "
        f"THEN {_date(g(named, 3), _month(g(named, 1), False), g(named, 2))}",
        f"WHEN regexp_full_match(s, '{named}') AND {_date(g(named, 3), _month(g(named, 1), True), g(named, 2))} IS NOT NULL "
        f"THEN {_date(g(named, 3), _month(g(named, 1), True), g(named, 2))}",
        f"WHEN regexp_full_match(s, '{stamp}') AND {_date(g(stamp, 1), g(stamp, 2), g(stamp, 3))} IS NOT NULL "
        f"THEN {_date(g(stamp, 1), g(stamp, 2), g(stamp, 3))}",
        f"WHEN regexp_full_match(s, '{us2}') AND {_date(_pivot(g(us2, 3)), g(us2, 1), g(us2, 2))} IS NOT NULL "
        f"THEN {_date(_pivot(g(us2, 3)), g(us2, 1), g(us2, 2))}",
        f"WHEN regexp_full_match(s, '{dmy}') THEN {_date(_pivot(g(dmy, 3)), _month(g(dmy, 2), False), g(dmy, 1))}",
        "END",
    ])
    return f"(SELECT {body} FROM (SELECT {s} AS s))"


def split_code_list(x: str) -> str:
    return f"coalesce(list_filter(regexp_split_to_array({x}, '[,;{WHITE_SPACE}]+'), lambda c: c <> ''), [])"


def form(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN strpos({c}, ';') > 0 THEN {clean(f'split_part({c}, chr(59), 1)')} ELSE {c} END)"


def route(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN strpos({c}, ';') > 0 THEN {clean(f'substr({c}, strpos({c}, chr(59)) + 1)')} END)"
