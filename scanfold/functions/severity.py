"""Severity banding, canonical spelling, scores and priority tiers."""

from pyspark.sql import Column, functions as F

from scanfold.functions.text import strip_ws

# Host score bands: lower bounds, highest first; "Low" is any score above 0.
CVSS_BANDS = (("Critical", 9.0), ("High", 7.0), ("Medium", 4.0))

# Severity spellings folded into canonical names after title-casing.
SEVERITY_ALIASES = {"Crit": "Critical", "Sever": "Critical",
                    "Mod": "Medium", "Moderate": "Medium"}

# Risk score per canonical severity; every other value scores 0.
RISK_SCORES = {"Critical": 10, "High": 8, "Medium": 5, "Low": 2}

# Priority tiers by minimum risk score; below the last bound is P4.
PRIORITY_BOUNDS = (("P1", 7), ("P2", 5), ("P3", 1))

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return _col(c).rlike(_DECIMAL_TEXT)


def severity_score(severity_text) -> Column:
    """Numeric host score: trimmed severity text, 0 when the element is absent.

    Text that is present but not a decimal number gives null; such results
    are quarantined before they reach the findings table.
    """
    t = strip_ws(_col(severity_text))
    return (F.when(_col(severity_text).isNull(), F.lit(0.0))
            .when(is_decimal_text(t), t.try_cast("double")))


def cvss_band(score) -> Column:
    """Critical from 9.0, High from 7.0, Medium from 4.0, Low above 0, else Log."""
    s = _col(score)
    expr = F.when(F.isnan(s), F.lit("Log"))
    for name, low in CVSS_BANDS:
        expr = expr.when(s >= low, F.lit(name))
    return expr.when(s > 0, F.lit("Low")).otherwise(F.lit("Log"))


def cvss_score(severity_text) -> Column:
    """Score rounded half up to one decimal, as decimal(3,1); absent is 0.0.

    Rounds the decimal text itself, not a double, so 8.95 gives 9.0.
    """
    t = strip_ws(_col(severity_text))
    exact = F.when(_col(severity_text).isNull(), F.lit(0).cast("decimal(38,18)")) \
        .when(is_decimal_text(t), t.try_cast("decimal(38,18)"))
    return F.round(exact, 1).try_cast("decimal(3,1)")


def canonical_severity(c) -> Column:
    """Null -> Unknown; else trim, title-case each word, fold known aliases."""
    titled = F.initcap(strip_ws(_col(c)))
    expr = F.when(_col(c).isNull(), F.lit("Unknown"))
    for alias, name in SEVERITY_ALIASES.items():
        expr = expr.when(titled == alias, F.lit(name))
    return expr.otherwise(titled)


def risk_score(severity_normalized) -> Column:
    """Critical 10, High 8, Medium 5, Low 2, anything else 0 (exact match)."""
    c = _col(severity_normalized)
    expr = None
    for name, score in RISK_SCORES.items():
        expr = (F.when if expr is None else expr.when)(c == name, F.lit(score))
    return expr.otherwise(F.lit(0)).cast("int")


def priority_tier(score, bounds=PRIORITY_BOUNDS, last: str = "P4") -> Column:
    """First tier whose lower bound the score reaches; ``last`` otherwise."""
    c = _col(score)
    expr = None
    for name, low in bounds:
        expr = (F.when if expr is None else expr.when)(c >= low, F.lit(name))
    return expr.otherwise(F.lit(last))
