"""Text cleaning for web report fields.

White space follows the Unicode definition plus the information separators
U+001C..U+001F, which is what a plain ``str.split()`` treats as white space.
``(?U)`` switches Java's ``\\s`` to Unicode white space.
"""

from pyspark.sql import Column, functions as F

WS_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_FIRST_WORD = r"(?U)^[\s\x{1c}-\x{1f}]*([^\s\x{1c}-\x{1f}]+)"

# Web severity levels kept as written; Critical is folded into High.
WEB_LEVELS = ("High", "Medium", "Low", "Informational")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty text becomes null; everything else is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def clean_text(c, n: int) -> Column:
    """Collapse every run of white space to one space, trim, keep n characters.

    The cut happens after trimming, so a trailing space can survive it.
    HTML and entities are left as written. Null or empty results are null.
    """
    collapsed = F.trim(F.regexp_replace(_col(c), WS_RUN, " "))
    return empty_to_null(F.substring(collapsed, 1, n))


def web_severity(riskdesc) -> Column:
    """Severity from the first word of a risk description, case-sensitive.

    High, Medium, Low and Informational stay, Critical becomes High, and
    anything else (Info, upper case, blank, null) is Informational.
    """
    word = F.regexp_extract(F.coalesce(_col(riskdesc), F.lit("")), _FIRST_WORD, 1)
    return (F.when(word == "Critical", F.lit("High"))
            .when(word.isin(*WEB_LEVELS), word)
            .otherwise(F.lit("Informational")))


def cwe_label(cweid) -> Column:
    """``CWE-<id>`` for any non-empty id text ("-1" gives "CWE--1"); else null."""
    c = _col(cweid)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit("CWE-"), c))


def evidence_text(method, param, evidence) -> Column:
    """``<method> <param> | <evidence>`` with the ends stripped.

    Method defaults to GET and parameter to empty text, so an empty parameter
    leaves two spaces ("GET  |"). Evidence is cleaned and cut to 200.
    """
    m = F.coalesce(_col(method), F.lit("GET"))
    p = F.coalesce(_col(param), F.lit(""))
    ev = F.coalesce(clean_text(evidence, 200), F.lit(""))
    return strip_ws(F.concat(m, F.lit(" "), p, F.lit(" | "), ev))
