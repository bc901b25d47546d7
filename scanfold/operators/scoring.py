"""Severity source, canonical severity, score and priority; weighted model."""

import json
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from scanfold.functions import (
    canonical_severity, priority_tier, risk_score, strip_ws, target_host, target_url,
)
from scanfold.sources.reports import as_of_col

# Weighted model (documented risk weights). "Unknown", "Informational", "internal" and
# "default" also hold for every value that isn't listed.
TACTIC_WEIGHTS = {
    "Exfiltration": "1.0", "Impact": "1.0", "Initial Access": "1.0",
    "Execution": "0.95", "Privilege Escalation": "0.95",
    "Persistence": "0.90", "Credential Access": "0.90",
    "Lateral Movement": "0.85", "Command and Control": "0.85",
    "Collection": "0.80", "Defense Evasion": "0.70", "Discovery": "0.60",
    "Reconnaissance": "0.50", "Resource Development": "0.40", "Unknown": "0.30",
}
SEVERITY_WEIGHTS = {"Critical": "1.0", "High": "0.9", "Medium": "0.6", "Low": "0.3", "Informational": "0.1"}
ASSET_CRITICALITY = {"default": "0.7"}
EXPOSURE_WEIGHTS = {"internet_facing": "1.2", "localhost": "0.8", "internal": "1.0"}
FACTOR_SHARES = ("0.4", "0.4", "0.2")  # tactic, severity, asset
WEIGHTED_BOUNDS = (("P1", 75), ("P2", 60), ("P3", 40))
# Remediation windows per weighted tier; P4 has none.
REMEDIATION_WINDOWS = {"P1": timedelta(hours=24), "P2": timedelta(days=7), "P3": timedelta(days=30)}

_DEC = "decimal(10,4)"


@dataclass(frozen=True)
class RiskWeights:
    """Weights and tier thresholds of the weighted model."""
    tactics: dict = field(default_factory=lambda: TACTIC_WEIGHTS)
    severities: dict = field(default_factory=lambda: SEVERITY_WEIGHTS)
    assets: dict = field(default_factory=lambda: ASSET_CRITICALITY)
    exposures: dict = field(default_factory=lambda: EXPOSURE_WEIGHTS)
    bounds: tuple = WEIGHTED_BOUNDS


def read_weights(text: str) -> RiskWeights:
    """Weights from the JSON text of an edited weights file; entries it lacks keep their documented values.

    A host named under ``asset_criticality`` takes that value instead of the asset register's.
    """
    file = json.loads(text or "{}", parse_float=Decimal)
    merged = lambda section, documented: documented | {k: str(v) for k, v in (file.get(section) or {}).items()}
    thresholds = dict(WEIGHTED_BOUNDS) | (file.get("priority_thresholds") or {})
    return RiskWeights(merged("tactic_weights", TACTIC_WEIGHTS), merged("severity_weights", SEVERITY_WEIGHTS),
                       merged("asset_criticality", ASSET_CRITICALITY), merged("exposure_multiplier", EXPOSURE_WEIGHTS),
                       tuple((tier, thresholds[tier]) for tier, _ in WEIGHTED_BOUNDS))


def _severity_source(columns) -> Column:
    """The severity column, else risk, else 'Unknown'."""
    if "severity" in columns:
        return F.col("severity")
    if "risk" in columns:
        return F.col("risk")
    return F.lit("Unknown")


def severity_column(df: DataFrame) -> DataFrame:
    """Add ``source_severity``: the severity column, else risk, else 'Unknown'."""
    return df.withColumn("source_severity", _severity_source(df.columns))


def score(df: DataFrame) -> DataFrame:
    """Add severity_normalized, risk_score and priority (other columns pass through).

    Two projections: the canonical severity, then score and tier from it.
    """
    sev = df.withColumn("severity_normalized", canonical_severity(_severity_source(df.columns)))
    risk = risk_score("severity_normalized")
    return sev.withColumns({"risk_score": risk, "priority": priority_tier(risk)})


def _lookup(c, table: dict, default: str):
    other = F.lit(default).cast(_DEC)
    expr = None
    for k, v in table.items():
        expr = (F.when if expr is None else expr.when)(c == k, F.lit(v).cast(_DEC))
    return other if expr is None else expr.otherwise(other)


def latest_assets(assets: DataFrame) -> DataFrame:
    """One row per normalized host: the latest version's criticality and exposure."""
    key = F.lower(strip_ws(F.col("asset_host")))
    latest = F.max(F.struct("updated_at", "criticality", "exposure"))
    return (assets.select(key.alias("host_key"), "updated_at", "criticality", "exposure")
            .groupBy("host_key").agg(latest.alias("v"))
            .select("host_key", F.col("v.criticality").alias("criticality"),
                    F.col("v.exposure").alias("exposure")))


def with_asset_factors(enriched: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``host_key`` and the asset's ``criticality`` and ``exposure``.

    Assets join on the finding's target host; the join is an equi-join on a
    normalized key (AQE broadcasts the asset side when it is small and splits
    skewed hosts).
    """
    lat = latest_assets(assets).withColumnRenamed("host_key", "_registered")
    key = F.lower(strip_ws(target_host(target_url(F.col("asset")))))
    return enriched.withColumn("host_key", key).join(lat, F.col("host_key") == F.col("_registered"), "left").drop("_registered")


def weighted_score(weights: RiskWeights = RiskWeights()) -> Column:
    """clamp(100*(.4t+.4s+.2a)*e*conf, 0, 100) as decimal(4,1), over rows of ``with_asset_factors``.

    Computed in decimals so half-up rounding is exact.
    """
    t = _lookup(F.col("attack_tactic"), weights.tactics, weights.tactics["Unknown"])
    s = _lookup(F.col("severity_normalized"), weights.severities, weights.severities["Informational"])
    named = {host.lower(): value for host, value in weights.assets.items() if host != "default"}
    a = F.coalesce(_lookup(F.col("host_key"), named, None), F.col("criticality").cast(_DEC), F.lit(weights.assets["default"]).cast(_DEC))
    e = _lookup(F.lower(strip_ws(F.col("exposure"))), weights.exposures, weights.exposures["internal"])
    conf = F.col("attack_confidence").cast("string").try_cast("decimal(20,10)")
    ts, ss, as_ = (F.lit(x).cast(_DEC) for x in FACTOR_SHARES)
    raw = F.lit(100) * (ts * t + ss * s + as_ * a) * e * conf
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(100))
    return F.round(clamped, 1).cast("decimal(4,1)")


def weighted_risk(enriched: DataFrame, assets: DataFrame, weights: RiskWeights = RiskWeights()) -> DataFrame:
    """Add ``weighted_score``."""
    return (with_asset_factors(enriched, assets).withColumn("weighted_score", weighted_score(weights))
            .drop("host_key", "criticality", "exposure"))


def rescored(enriched: DataFrame, assets: DataFrame, weights: RiskWeights) -> DataFrame:
    """Add score and tier under the documented weights (``old_``) and under ``weights`` (``new_``), from one join."""
    scores = with_asset_factors(enriched, assets).withColumns({"old_score": weighted_score(), "new_score": weighted_score(weights)})
    return scores.withColumns({"old_priority": priority_tier("old_score", WEIGHTED_BOUNDS), "new_priority": priority_tier("new_score", weights.bounds)})


def weighted_priority(df: DataFrame, bounds=WEIGHTED_BOUNDS) -> DataFrame:
    return df.withColumn("weighted_priority", priority_tier("weighted_score", bounds))


def due_after(start: Column, tier: Column) -> Column:
    """The remediation deadline of a tier, counted from ``start``; null for tiers without one."""
    # A lookup names the tier once; with a CASE the generated code of some jobs outgrows what Java compiles.
    seconds = F.create_map(*[F.lit(x) for name, window in REMEDIATION_WINDOWS.items() for x in (name, int(window.total_seconds()))])
    return start + F.make_dt_interval(secs=F.element_at(seconds, tier))


def remediation_due(df: DataFrame, as_of=None) -> DataFrame:
    """Add ``scan_time`` (as_of for rows without one) and ``due_at`` by tier."""
    st = F.coalesce(F.col("scan_time"), as_of_col(as_of)) if "scan_time" in df.columns \
        else as_of_col(as_of)
    return df.withColumn("scan_time", st).withColumn("due_at", due_after(F.col("scan_time"), F.col("weighted_priority")))

