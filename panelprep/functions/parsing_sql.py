"""DuckDB equivalents of this package's parsing expressions, used by the ``*_sql`` modules."""


def first_list_item(text: str) -> str:
    return f"string_split({text}, ';')[1]"


def instant(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[1-9][0-9]{{3}}-[0-9][0-9]-[0-9][0-9]')
            THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '[1-9][0-9]{{3}}-[0-9][0-9]-[0-9][0-9]T[0-9][0-9](:[0-9][0-9]){{2}}Z')
            THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')
    END"""


def year_label(text: str) -> str:
    return f"coalesce(strftime({instant(text)}, '%Y'), '')"


def amount(text: str) -> str:
    digits = f"replace({text}, ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '-?[0-9]{{1,18}}') THEN try_cast({digits} AS BIGINT) END"


def number(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE)
    END"""


def sector(text: str) -> str:
    without_suffix = f"regexp_replace(nullif({text}, '!$!0'), '!.+', '', 's')"
    return f"regexp_replace({without_suffix}, '^[(]Historic[)]', '')"
