"""Ordered classification rules (first match wins).

The rule list is configuration: it is normalized as a DataFrame, checked to
be small, collected once and compiled into one ordered ``CASE WHEN`` over
literal patterns. Classification is then a projection of the findings
table: no join, no shuffle, no row multiplication, and Catalyst sees
constant patterns. Rule order is precedence; rules are never reordered.

Patterns are written in the common backtracking dialect where
``(?P<name>...)`` names a group. They are validated in that dialect and then
translated to Java's. A pattern that the source dialect rejects never matches; one
that only Java rejects is matched in Python, in Arrow batches.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scanfold.functions import strip_ws

KNOWN_TYPES = ("finding_name", "cwe", "cve")
DEFAULT_TACTIC = "Unknown"
DEFAULT_REASON = "Rule-based mapping"
DEFAULT_CONFIDENCE = 0.5
NO_MATCH_REASON = "No matching rule found"
REVIEW_BELOW = 0.7
# Upper bound on rules compiled into one expression; beyond it the plan
# would grow too large to generate code for.
BLOCK_RULES = 200
# Spark's cast also takes type suffixes, as in 0.9f.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Case-insensitive with Unicode case folding, Unicode classes, and only LF
# as a line terminator (so "." also matches CR), as in the source dialect.
_FLAGS = "(?iuUd)"

RULE_COLS = ("rule_id", "match_type", "pattern", "tactic", "technique_id",
             "technique_name", "reason", "confidence", "known")


def rule_table(rules: DataFrame) -> DataFrame:
    """Normalize raw rules: lower-case type (not trimmed), trimmed labels, defaults."""
    conf = strip_ws(F.col("confidence"))
    return rules.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.lower("match_type").alias("match_type"),
        F.col("pattern"),
        F.coalesce(strip_ws(F.col("tactic")), F.lit(DEFAULT_TACTIC)).alias("tactic"),
        F.nullif(strip_ws(F.col("technique_id")), F.lit("")).alias("technique_id"),
        F.nullif(strip_ws(F.col("technique_name")), F.lit("")).alias("technique_name"),
        F.coalesce(strip_ws(F.col("reason")), F.lit(DEFAULT_REASON)).alias("reason"),
        F.coalesce(F.when(conf.rlike(_NUMBER), conf).try_cast("double"), F.lit(DEFAULT_CONFIDENCE)).alias("confidence"),
        F.lower("match_type").isin(*KNOWN_TYPES).alias("known"),
    )


@dataclass(frozen=True)
class Rule:
    rule_id: int
    match_type: str
    pattern: str
    tactic: str
    technique_id: str
    technique_name: str
    reason: str
    confidence: float
    known: bool

    @property
    def is_cve_regex(self) -> bool:
        p = self.pattern or ""
        return p.startswith("/") and p.endswith("/")


# An escaped character, a character class, a repeat count without a lower bound, a comment, a named group or its repetition.
_DIFFERENT = re.compile(r"\\.|\[(?P<but>\^?)(?P<set>\]?(?:\\.|[^\]\\])*)\]|\{,(?P<most>\d+)\}|(?P<comment>\(\?#[^)]*\))"
                        r"|\(\?P<(?P<name>[^>]*)>|\(\?P=(?P<again>[^)]*)\)", re.DOTALL)


def to_java_regex(pattern: str) -> str:
    """Translate source-dialect syntax Java spells differently."""
    names = {}

    def same_meaning(m):
        if m["comment"]:
            return ""
        if m["name"] is not None:
            return f"(?<{names.setdefault(m['name'], f'g{len(names) + 1}')}>"
        if m["again"] is not None:
            return f"\\k<{names.get(m['again'], m['again'])}>"
        if m["most"]:
            return "{0," + m["most"] + "}"
        if m["set"] is None:
            return "\\z" if m.group() == "\\Z" else m.group()
        # In Java's classes "[" opens a nested class and "&&" intersects.
        inner = re.sub(r"\\.|[\[&]|^\]", lambda c: c.group() if len(c.group()) > 1 else "\\" + c.group(), m["set"], flags=re.DOTALL)
        return f"[{m['but']}{inner}]"

    return _DIFFERENT.sub(same_meaning, pattern)


def python_match(pattern: str, at_start: bool = False, each_id: bool = False):
    """A function of a text column: whether ``pattern`` occurs in it, ignoring case.

    For patterns that Java can't express, such as conditionals. ``at_start`` allows
    a match at the start alone, ``each_id`` tries all comma-separated parts.
    """
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        regex = re.compile(pattern, re.IGNORECASE)
        test = regex.match if at_start else regex.search
        parts = lambda text: [part.strip(" ") for part in text.split(",")] if each_id else [text]
        return pa.array([text is not None and any(map(test, parts(text))) for text in texts.to_pylist()], pa.bool_())

    return found


_JAVA_OK: dict = {}


def _java_accepts(spark: SparkSession, regexes) -> dict:
    """Which regexes Java compiles.

    Each pattern is applied to a literal over the one-row relation, so the
    optimizer folds it to a constant on the driver and no job runs; a
    pattern Java rejects fails while folding. A failing group is split in
    halves to find the patterns at fault.
    """
    todo = [r for r in dict.fromkeys(regexes) if r not in _JAVA_OK]
    one_row = spark.sql("SELECT '' AS s")

    def check(group):
        try:
            one_row.select(*[F.col("s").rlike(r) for r in group]).collect()
            _JAVA_OK.update({r: True for r in group})
        except Exception:
            if len(group) == 1:
                _JAVA_OK[group[0]] = False
            else:
                mid = len(group) // 2
                check(group[:mid])
                check(group[mid:])

    if todo:
        check(todo)
    return {r: _JAVA_OK[r] for r in regexes}


def _source_accepts(pattern: str) -> bool:
    try:
        re.compile(pattern)
        return True
    except (re.error, TypeError, ValueError, OverflowError):
        return False


class RuleSet:
    """Compiled rules with column expressions for matching and labelling."""

    def __init__(self, spark: SparkSession, rules):
        self.rules = sorted(rules, key=lambda r: r.rule_id)
        regexes = {}
        for r in self.rules:
            src = self._regex_source(r)
            if src is not None and _source_accepts(src):
                regexes[r.rule_id] = self._java_regex(r, src)
        ok = _java_accepts(spark, list(regexes.values())) if regexes else {}
        self.regex = {rid: rx for rid, rx in regexes.items() if ok[rx]}
        self.python_only = regexes.keys() - self.regex.keys()

    @staticmethod
    def _regex_source(r: Rule):
        if r.match_type == "finding_name":
            return r.pattern or ""
        if r.match_type == "cve" and r.is_cve_regex:
            return r.pattern[1:-1]
        return None

    @staticmethod
    def _java_regex(r: Rule, src: str) -> str:
        java = to_java_regex(src)
        if r.match_type == "cve":
            return f"{_FLAGS}^(?:{java})"
        return _FLAGS + java

    # -- per-rule predicates -------------------------------------------------
    def match(self, r: Rule, per_id: bool = False) -> Column:
        """Whether rule ``r`` matches a finding row (false for unknown types)."""
        if not r.known:
            return F.lit(False)
        if r.match_type == "finding_name":
            name = F.coalesce(F.col("finding_name"), F.lit(""))
            if r.rule_id in self.python_only:
                return python_match(self._regex_source(r))(name)
            return name.rlike(self.regex[r.rule_id]) if r.rule_id in self.regex else F.lit(False)
        text = F.col(r.match_type)
        present = text.isNotNull() & (text != "")
        if r.match_type == "cve" and r.is_cve_regex:
            if r.rule_id in self.python_only:
                return present & python_match(self._regex_source(r), at_start=True, each_id=per_id)(text)
            if r.rule_id not in self.regex:
                return F.lit(False)
            rx = self.regex[r.rule_id]
            if per_id:
                return present & F.exists(F.split(text, ","), lambda x: F.trim(x).rlike(rx))
            return present & F.coalesce(text.rlike(rx), F.lit(False))
        p = r.pattern or ""
        if p == "":
            return F.lit(False)
        pu = F.upper(F.lit(p))
        if per_id:
            test = (lambda x: F.upper(F.trim(x)) == pu) if r.match_type == "cwe" \
                else (lambda x: F.upper(F.trim(x)).startswith(pu))
            return present & F.exists(F.split(text, ","), test)
        if r.match_type == "cwe":
            return present & F.upper(text).contains(pu)
        return present & F.upper(text).startswith(pu)

    def of_type(self, kind: str):
        """Rules of one matching kind: finding_name, cwe, cve_prefix, cve_regex."""
        if kind == "cve_prefix":
            return [r for r in self.rules if r.match_type == "cve" and not r.is_cve_regex]
        if kind == "cve_regex":
            return [r for r in self.rules if r.match_type == "cve" and r.is_cve_regex]
        return [r for r in self.rules if r.match_type == kind]

    def matched_ids(self, rules, per_id: bool = False) -> Column:
        """Array of the ids of ``rules`` that match the row, in rule order."""
        if not rules:
            return F.array().cast("array<int>")
        arr = F.array(*[F.when(self.match(r, per_id), F.lit(r.rule_id)) for r in rules])
        return F.filter(arr, lambda x: x.isNotNull())

    # -- first match ---------------------------------------------------------
    def winner(self, rules, per_id: bool = False) -> Column:
        """Struct of the id and labels of the first of ``rules`` that matches; null if none."""
        expr = None
        for r in rules:
            if not r.known:
                continue
            m = self.match(r, per_id)
            label = F.struct(F.lit(r.rule_id).alias("rule_id"),
                             F.lit(r.tactic).cast("string").alias("tactic"),
                             F.lit(r.technique_id).cast("string").alias("technique_id"),
                             F.lit(r.technique_name).cast("string").alias("technique_name"),
                             F.lit(float(r.confidence)).cast("double").alias("confidence"),
                             F.lit(r.reason).cast("string").alias("reason"))
            expr = F.when(m, label) if expr is None else expr.when(m, label)
        if expr is None:
            return F.lit(None).cast(
                "struct<rule_id:int,tactic:string,technique_id:string,technique_name:string,"
                "confidence:double,reason:string>")
        return expr

    def apply(self, df: DataFrame, per_id: bool = False) -> DataFrame:
        """Add the mapping columns; row count is unchanged."""
        w = F.col("_rule")
        hit = w.isNotNull()
        conf = F.when(hit, w["confidence"]).otherwise(F.lit(0.0))
        added = {
            "rule_id": w["rule_id"],
            "attack_tactic": F.when(hit, w["tactic"]).otherwise(F.lit(DEFAULT_TACTIC)),
            "attack_technique_id": w["technique_id"],
            "attack_technique_name": w["technique_name"],
            "attack_confidence": conf,
            "mapping_method": F.when(hit, F.lit("rule")).otherwise(F.lit("rule_no_match")),
            "reason": F.when(hit, w["reason"]).otherwise(F.lit(NO_MATCH_REASON)),
            "needs_review": conf < REVIEW_BELOW,
        }
        # One projection for each block of rules, where earlier blocks win, then the labels.
        kept = [F.col(c) for c in df.columns if c not in added]
        matched = df.select(*kept, self.winner(self.rules[:BLOCK_RULES], per_id).alias("_rule"))
        for at in range(BLOCK_RULES, len(self.rules), BLOCK_RULES):
            block = self.winner(self.rules[at:at + BLOCK_RULES], per_id)
            matched = matched.select(*kept, F.coalesce("_rule", block).alias("_rule"))
        return (matched.select(*kept, *[e.alias(n) for n, e in added.items()]))


def compile_rules(spark: SparkSession, rules: DataFrame) -> RuleSet:
    """Normalize and compile a raw rule table, a configuration written by hand."""
    rows = rule_table(rules).orderBy("rule_id").collect()
    return RuleSet(spark, [Rule(**{k: row[k] for k in RULE_COLS}) for row in rows])


def rule_shadowing(findings: DataFrame, rs: RuleSet) -> DataFrame:
    """Per rule: rows it matches on its own, rows it wins, and rows taken earlier.

    Each row's matching rule ids are listed once, in precedence order, so the
    first one is the winner. Exploding that short list and counting per rule
    evaluates every pattern once per row; the partial aggregate runs before
    the shuffle, which then carries at most one row per rule and task.
    """
    hits = findings.select(F.posexplode(rs.matched_ids(rs.rules)).alias("pos", "rule_id"))
    counts = hits.groupBy("rule_id").agg(F.count(F.lit(1)).alias("matches"),
                                         F.count_if(F.col("pos") == 0).alias("wins"))
    # Both sides hold at most one row per rule .
    catalogue = findings.sparkSession.createDataFrame(
        [(r.rule_id, r.match_type) for r in rs.rules], "rule_id int, match_type string")
    return (catalogue.join(F.broadcast(counts), "rule_id", "left")
            .select("rule_id", "match_type",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"))
            .withColumn("shadowed", F.col("matches") - F.col("wins")))
