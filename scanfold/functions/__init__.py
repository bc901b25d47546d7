"""Column -> Column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from scanfold.functions.text import (
    clean_text, cwe_label, evidence_text, empty_to_null, strip_ws, web_severity,
)
from scanfold.functions.severity import (
    canonical_severity, cvss_band, cvss_score, is_decimal_text, priority_tier,
    risk_score, severity_score,
)
from scanfold.functions.targets import target_host, target_url

__all__ = [
    "clean_text", "cwe_label", "evidence_text", "empty_to_null", "strip_ws",
    "web_severity", "canonical_severity", "cvss_band", "cvss_score",
    "is_decimal_text", "priority_tier", "risk_score", "severity_score",
    "target_host", "target_url",
]
