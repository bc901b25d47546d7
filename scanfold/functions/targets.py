"""Target URL and bare host of a finding's asset."""

from pyspark.sql import Column, functions as F

_HAS_SCHEME = r"(?i)^https?://"
# scheme://[user@]host[:port][/path][?query][#fragment]
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def target_url(asset) -> Column:
    """The asset if it already starts with http:// or https://, else http://asset."""
    a = _col(asset)
    return F.when(a.rlike(_HAS_SCHEME), a).otherwise(F.concat(F.lit("http://"), a))


def target_host(url) -> Column:
    """Host part of a URL as written (no user, port, path or query); null if none."""
    return F.nullif(F.regexp_extract(_col(url), _HOST, 1), F.lit(""))
