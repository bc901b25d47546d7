"""Quality classification that combines a document's own evidence with its site's record.

A document classifier reads the whole text: shares of symbols, digits, capitals
and repeated words, and words that mark rejected documents in the labelled sample.
Its probabilities are aggregated by host and by path. Empirical Bayes shrinks
each host's mean toward the global one and each path's mean toward its host's,
the more so the fewer documents it has; the strength of both priors comes from
how much sites truly differ. The path's posterior then replaces the global
prior in the document's odds. It leaves the document itself out, whose evidence would
count twice otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scanfold.llm.linear import logistic_regression
from scanfold.llm.names import unused
from scanfold.llm.shingles import LETTERS_AND_DIGITS, chunks, text_bytes, word_hashes
from scanfold.llm.storage import stored

SAMPLE = 20_000
MARKERS = 20_000
ACCEPT = 0.5
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-" for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_CAPITAL = np.array([65 <= b < 91 for b in range(256)])
_SHOUT = np.array([chr(b) in "!?" for b in range(256)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(texts: pa.Array, markers: np.ndarray, worth: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of features for runs of texts; ``markers`` are sorted hashes of marking words, ``worth`` their weights."""
    raw, offsets = text_bytes(texts)
    for a, b in chunks(offsets):
        part, own = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        words, _, bounds = word_hashes(part, own, LETTERS_AND_DIGITS)
        again = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
        again[bounds[:-1][bounds[:-1] < len(words)]] = False
        marked, value = np.zeros(len(words), bool), np.zeros(len(words))
        if len(markers):
            at = np.minimum(np.searchsorted(markers, words), len(markers) - 1)
            marked = markers[at] == words
            value = np.where(marked, worth[at], 0)
        count, size = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(own), 1)
        value = np.diff(np.concatenate([[0], np.cumsum(value)])[bounds])
        yield np.column_stack([
            *[np.minimum(_sums(kind[part], own) / size * 20, 3) for kind in (_SYMBOL, _DIGIT, _CAPITAL, _SHOUT)],
            np.minimum(_sums(again, bounds) / count * 10, 3), np.log1p(np.diff(bounds)) / 5, np.minimum(size / count / 10, 3),
            np.minimum(_sums(marked, bounds), 1), np.minimum(value / count * 5, 3)])


@dataclass
class QualityModel:
    markers: np.ndarray
    worth: np.ndarray
    weights: np.ndarray
    share: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        odds = [x @ self.weights[:-1] + self.weights[-1] for x in features(texts, self.markers, self.worth)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -15, 15)))


def marking_words(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that far more rejected documents hold than chance allows, at most ``MARKERS``, and their log-odds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            good = batch["good"].to_numpy(zero_copy_only=False)
            for a, b in chunks(offsets):
                words, _, bounds = word_hashes(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], LETTERS_AND_DIGITS)
                own = [np.unique(words[x:y]) for x, y in zip(bounds, bounds[1:])]
                values, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_inverse=True)
                bad = np.repeat(~good[a:b], [len(x) for x in own])
                n = np.bincount(place, minlength=len(values))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n), pa.array(np.bincount(place[bad], minlength=len(values)))], names=["word", "n", "bad"])

    base = F.lit(1 - sample.agg(F.coalesce(F.avg(F.col("good").cast("int")), F.lit(1.0))).first()[0])
    surplus = (F.col("bad") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base) + 1e-9)
    words = (sample.mapInArrow(run, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                   .filter((F.col("n") >= 4) & (F.col("bad") >= 0.9 * F.col("n"))).withColumn("surplus", surplus).filter("surplus >= 4.5")
                   .orderBy(F.desc("surplus"), "word").limit(MARKERS)
                   .select("word", F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5)).alias("worth")).toPandas())
    hashes = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], words["worth"].to_numpy(np.float64)[order]


def fit(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, those with the smallest hashed ids.

    A document is good if its ``quality`` is 1 and it isn't ``toxic``. Without
    labels of both kinds every document is as good as any other.
    """
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) != 1)
    chosen = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample bounds the broadcast.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good").filter("text is not null"), "labelled_sample")
    markers, worth = marking_words(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [row.tobytes() for part in features(batch["text"], markers, worth) for row in part.astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch["good"]], names=["x", "good"])

    found = rows.mapInArrow(run, "x binary, good boolean").toPandas()
    y = found["good"].to_numpy(bool)
    width = next(features(pa.array([""]), markers, worth)).shape[1]
    if not 0 < y.sum() < len(y):
        return QualityModel(markers, worth, np.zeros(width + 1), 0.5)
    return QualityModel(markers, worth, logistic_regression(np.frombuffer(b"".join(found["x"])).reshape(len(found), width), y), float(y.mean()))


def prior_weight(sites: DataFrame, toward: Column) -> float:
    """How many documents a prior mean counts for, from sites with ``n`` documents, sum ``s`` and sum of squares ``ss``.

    That is the variance within sites over the variance between them, both estimated from all sites.
    """
    within = F.sum(F.col("ss") - F.col("s") ** 2 / F.col("n")) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    spread = F.sum(F.col("n") * (F.col("s") / F.col("n") - toward) ** 2) - F.count("*") * within
    between = F.greatest(spread / F.greatest(F.sum("n"), F.lit(1)), F.lit(1e-9))
    return sites.agg((F.greatest(within, F.lit(1e-9)) / between).alias("k")).first()["k"] or 1.0


def shrunk(total: Column, n: Column, toward: Column, weight: float) -> Column:
    """The mean of ``n`` documents, drawn toward a prior mean that counts for ``weight`` documents."""
    return (total + weight * toward) / (n + weight)


def assess(docs: DataFrame, model: QualityModel, *, text: str = "text", host: str = "source", path: str = "lang") -> DataFrame:
    """Add ``evidence``, ``site_quality``, ``quality_score`` (all 0 to 1) and ``accepted`` to all documents.

    ``site_quality`` is what the other documents of a document's path and host say; its own evidence counts once.
    Null texts read as empty. Documents without a host or path form a site of
    their own. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(texts), pa.float64())

    docs = docs.drop("evidence", "site_quality", "quality_score", "accepted")
    own_host, own_path, record = unused(docs, "site_host", "site_path", "site_record")
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host, path)]
    scored = docs.withColumn("evidence", evidence(F.col(text)))
    p = F.col("evidence")
    sums = ("n", "s", "ss")
    paths = stored(scored.groupBy(site[0].alias(own_host), site[1].alias(own_path))
                         .agg(F.count("*").alias("n"), F.sum(p).alias("s"), F.sum(p * p).alias("ss")), "path_quality")
    overall = F.lit(paths.agg(F.sum("s") / F.sum("n")).first()[0] or 0.5)
    hosts = paths.groupBy(own_host).agg(*[F.sum(c).alias(c) for c in sums])
    host_weight = prior_weight(hosts, overall)
    records = stored(paths.join(hosts.select(own_host, F.col("n").alias("host_n"), F.col("s").alias("host_s")), own_host), "site_records")
    path_weight = prior_weight(records, shrunk(F.col("host_s"), F.col("host_n"), overall, host_weight))
    records = records.select(own_host, own_path, F.struct("n", "s", "host_n", "host_s").alias(record))
    others = lambda name, part: F.col(record)[name] - part
    host_quality = shrunk(others("host_s", p), others("host_n", 1), overall, host_weight)
    odds = lambda x: F.log(x / (1 - x))
    inner = lambda x: F.least(F.greatest(x, F.lit(1e-6)), F.lit(1 - 1e-6))
    total = odds(inner(p)) + odds(inner(F.col("site_quality"))) - odds(inner(overall))
    return (scored.join(records, (site[0] == F.col(own_host)) & (site[1] == F.col(own_path)), "left")
                  .withColumn("site_quality", shrunk(others("s", p), others("n", 1), host_quality, path_weight)).drop(own_host, own_path, record)
                  .withColumn("quality_score", 1 / (1 + F.exp(-total))).withColumn("accepted", F.col("quality_score") >= ACCEPT))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and whether it is accepted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return assess(docs, model).select("doc_id", "evidence", "site_quality", "quality_score", "accepted")
