"""Repairs for the place, jurisdiction, line and operator names of the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import title_case

# Ordered province rewrites: (pattern, replacement).  Each rule runs on the
# previous rule's output, ignores case (accented letters included) and
# replaces every matching substring.  These values define the canonical
# province names the reports group by.
PROVINCE_RULES = (
    (r".*Aut.*Buenos.*", "Buenos Aires"),
    (r"C\.a\.b\.a.*", "Buenos Aires"),
    (r"^CABA$", "Buenos Aires"),
    (r".*Entre R.*", "Entre Ríos"),
    (r".*R.*o N.*", "Río Negro"),
    (r".*Neuqu.*", "Neuquén"),
    (r"Tucuman", "Tucumán"),
    (r"Cordoba", "Córdoba"),
    (r"Jn", "Buenos Aires"),
    (r"Desconocida", "Buenos Aires"),
    (r"Sin Datos de Provincia", "Buenos Aires"),
)

# Ordered jurisdiction rewrites, applied the same way.
JURISDICTION_RULES = (
    (r"C\.a\.b\.a.*", "CABA"),
    (r"Desconocida", "CABA"),
    (r"Sin Datos de Jurisdicción", "CABA"),
)

# Regex flags: ignore case with Unicode case folding, and treat only "\n" as a
# line end for "." and "$".
_FLAGS = "(?iud)"

# Broken UTF-8 "ñ" as it reads after a Latin-1 round trip.
_BROKEN_ENYE = "ï¿½"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")


def apply_rules(c: Column | str, rules) -> Column:
    """Apply ordered (pattern, replacement) rewrites, each on the previous output.

    Most names match no rule, which one search for all patterns tells; a
    pattern is found with or without the text around it.
    """
    c = _col(c)
    out = c
    for pattern, replacement in rules:
        out = F.regexp_replace(out, _FLAGS + pattern, _java_replacement(replacement))
    any_rule = "|".join(pattern.removeprefix(".*").removesuffix(".*") for pattern, _ in rules)
    return F.when(c.rlike(_FLAGS + any_rule), out).otherwise(c)


def canonical_province(c: Column | str, rules=PROVINCE_RULES) -> Column:
    """Province name after the ordered rewrite rules."""
    return apply_rules(c, rules)


def canonical_jurisdiction(c: Column | str, rules=JURISDICTION_RULES) -> Column:
    """Missing and unknown jurisdictions become CABA; the rest is title-cased."""
    x = apply_rules(F.coalesce(_col(c), F.lit("CABA")), rules)
    return F.when(F.upper(x) == "CABA", F.lit("CABA")).otherwise(title_case(x))


def strip_line_prefix(c: Column | str, prefix: str = "BSAS_LINEA_") -> Column:
    """Line name with every regional prefix removed, in any case; missing is the text 'None'."""
    return F.regexp_replace(
        F.coalesce(_col(c), F.lit("None")), F.lit("(?iu)" + _quote(prefix)), F.lit("")
    )


def repair_operator_name(c: Column | str) -> Column:
    """Restore broken 'ñ', collapse runs of 'ñ' and title-case; missing is the text 'None'."""
    x = F.coalesce(_col(c), F.lit("None"))
    x = F.replace(x, F.lit(_BROKEN_ENYE), F.lit("ñ"))
    x = F.regexp_replace(x, "ñ+", "ñ")
    return title_case(x)


def rain_label(c: Column | str) -> Column:
    """'Lluvia' when rain is above 0, otherwise 'Seco' (missing and NaN included)."""
    c = _col(c)
    return F.when((c > 0) & ~F.isnan(c), F.lit("Lluvia")).otherwise(F.lit("Seco"))


def _quote(s: str) -> str:
    return "\\Q" + s + "\\E"
