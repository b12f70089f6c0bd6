"""DuckDB spellings of the column functions, used to state query results in SQL.

They build SQL text only; the reference SQL of each query sits beside its
DataFrame code and is compared with it in the tests.
"""

from __future__ import annotations

from ridelake.functions.repair import JURISDICTION_RULES, PROVINCE_RULES
from ridelake.functions.text import NULL_TOKENS

# Python's str.isspace() characters, as an RE2 class.
_BLANK = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_CASED = r"\p{Lu}\p{Ll}\p{Lt}ªº"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    """SQL text: Python's str.strip()."""
    return f"regexp_replace({x}, {q('^' + _BLANK + '+|' + _BLANK + '+$')}, '', 'g')"


def title(x: str) -> str:
    """SQL text: Python's str.title()."""
    runs = f"regexp_extract_all({x}, {q('([' + _CASED + ']+|[^' + _CASED + ']+)')}, 1)"
    fix = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, {q('^[' + _CASED + ']')}) "
        "THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END)"
    )
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string({fix}, '') END"


def capitalize(x: str) -> str:
    """SQL text: first character upper case, the rest lower case."""
    return f"(upper(substr({x}, 1, 1)) || lower(substr({x}, 2)))"


def null_token(x: str) -> str:
    """SQL text: null when the value is a missing-value token."""
    tokens = ", ".join(q(t) for t in NULL_TOKENS)
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def rules(x: str, rule_list) -> str:
    """SQL text: ordered case-insensitive rewrites."""
    out = x
    for pattern, replacement in rule_list:
        out = f"regexp_replace({out}, {q(pattern)}, {q(replacement)}, 'gi')"
    return out


def province(x: str) -> str:
    """SQL text: repaired province name."""
    return rules(x, PROVINCE_RULES)


def jurisdiction(x: str) -> str:
    """SQL text: repaired jurisdiction name."""
    fixed = rules(f"coalesce({x}, 'CABA')", JURISDICTION_RULES)
    return f"CASE WHEN upper({fixed}) = 'CABA' THEN 'CABA' ELSE {title(fixed)} END"


def line(x: str) -> str:
    """SQL text: line name without the regional prefix."""
    return f"regexp_replace(coalesce({x}, 'None'), 'BSAS_LINEA_', '', 'gi')"


def operator(x: str) -> str:
    """SQL text: repaired operator name."""
    fixed = f"regexp_replace(replace(coalesce({x}, 'None'), 'ï¿½', 'ñ'), 'ñ+', 'ñ', 'g')"
    return title(fixed)


def dayfirst_date(x: str) -> str:
    """SQL text: d/M/yyyy text to a date, null otherwise."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({x}, '%d/%m/%Y')::DATE END"
    )


def count(x: str) -> str:
    """SQL text: passenger-count text to a whole number, 0 when missing."""
    v = null_token(x)
    return (
        f"CASE WHEN ({v}) IS NULL THEN 0 "
        f"WHEN try_cast({v} AS BIGINT) IS NOT NULL AND NOT contains({v}, '.') THEN try_cast({v} AS BIGINT) "
        f"ELSE trunc(CAST({v} AS DOUBLE))::BIGINT END"
    )


WEEKDAY_LABELS = "['1-Lunes', '2-Martes', '3-Miércoles', '4-Jueves', '5-Viernes', '6-Sábado', '7-Domingo']"
