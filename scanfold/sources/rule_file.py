"""Reading the ordered classification rules from a YAML file that people edit.

The file has a list ``rules`` in order of precedence. Entries have the columns of
the rule table but ``rule_id``, which is an entry's place in the list, from 1.
"""

import yaml
from pyspark.sql import DataFrame, SparkSession

from scanfold.schemas import INPUT_TABLES

FIELDS = ("match_type", "pattern", "technique_id", "technique_name", "tactic", "confidence", "reason")


class _AsWritten(yaml.SafeLoader):
    """Keeps numbers, dates and words like ``yes`` as the text in the file; only nulls are told apart."""

    yaml_implicit_resolvers = {
        first: [(tag, regex) for tag, regex in known if tag == "tag:yaml.org,2002:null"]
        for first, known in yaml.SafeLoader.yaml_implicit_resolvers.items()}


def parse_rules(text: str) -> list[tuple]:
    """Rows of the rule table; an absent pattern is empty, any other absent value null."""
    try:
        content = yaml.load(text, Loader=_AsWritten)
    except yaml.YAMLError as error:
        raise ValueError(f"the rules file is no valid YAML: {error}") from error
    rules = content.get("rules") if isinstance(content, dict) else None
    if not isinstance(rules, list) or not rules:
        raise ValueError("the rules file has no list 'rules' with entries")
    for place, rule in enumerate(rules, 1):
        if not isinstance(rule, dict) or any(isinstance(rule.get(field), (dict, list)) for field in FIELDS):
            raise ValueError(f"entry {place} of the rules file is no set of texts")
    return [(place, *[rule.get(field) or ("" if field == "pattern" else rule.get(field)) for field in FIELDS]) for place, rule in enumerate(rules, 1)]


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The raw rule table of a rules file in any place that Spark reads."""
    text = spark.read.text(path, wholetext=True).first()
    rows = parse_rules(text["value"] if text else "")
    return spark.createDataFrame(rows, "rule_id int, " + ", ".join(f"{field} string" for field in FIELDS)).select(
        *[column.split()[0] for column in INPUT_TABLES["mapping_rules"].split(", ")])
