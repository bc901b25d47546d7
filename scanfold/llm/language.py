"""Language identification in two steps.

First a linear model tells the language family. Within the family, linear
support vector machines for each pair of languages vote, as close relatives
differ in other features than families do. Features are the frequencies of
hashed three-byte runs over the whole text, with digits, punctuation and case
ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scanfold.llm.linear import support_vector_machine
from scanfold.llm.shingles import chunks, text_bytes
from scanfold.llm.storage import stored

SAMPLE_PER_LANGUAGE = 1000
SAMPLE = 16_000
SLOTS = 4096
UNKNOWN = "und"

# Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_FOLDED = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)
_latin_letter = re.compile("[A-Za-z]").search


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; numbers such as fractions are none."""
    return bool(_latin_letter(text)) or any(map(str.isalpha, text))


def family(language: str) -> str:
    return _FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def slots(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The feature of the three bytes from each byte on; ``SLOTS`` where they leave the text."""
    b = _FOLDED[raw]
    b = np.concatenate([b, np.zeros(2, np.uint32)])
    found = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    ends = offsets[1:]
    for back in (1, 2):
        at = ends - back
        found[at[at >= offsets[:-1]]] = SLOTS
    return found


@dataclass
class LanguageModel:
    """``weights`` has a row for each feature and a column for each family, then for each pair of relatives."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        first = np.exp(margins[:len(self.families)] - margins[:len(self.families)].max())
        best = int(first.argmax())
        votes: dict[str, list[float]] = defaultdict(list)
        for (a, b), margin in zip(self.pairs, margins[len(self.families):]):
            share = 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
            votes[a].append(share)
            votes[b].append(1 - share)
        members = self.members[self.families[best]]
        # Most duels won, then the larger mean share.
        won = max(members, key=lambda m: (sum(s > 0.5 for s in votes[m]), sum(votes[m])))
        return won, float(first[best] / first.sum() * (np.mean(votes[won]) if votes[won] else 1))

    def margins(self, texts: pa.Array) -> Iterator[np.ndarray]:
        raw, offsets = text_bytes(texts)
        for a, b in chunks(offsets):
            own = offsets[a:b + 1] - offsets[a]
            sums = np.zeros((b - a, self.weights.shape[1]))
            full = np.flatnonzero(np.diff(own))
            if len(full):
                found = slots(raw[offsets[a]:offsets[b]], own)
                for c in range(self.weights.shape[1]):
                    sums[full, c] = np.add.reduceat(self.weights[:, c][found], own[full])
            yield sums / np.maximum(np.diff(own) - 2, 1)[:, None] + self.bias


def fit(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``sample`` texts of each language and ``SAMPLE`` texts in all, the ones with the smallest hashes.

    Hashes alone are compared and shuffled, then the sample's texts are read. The driver gets
    16 KB of features for each, so no more than 256 MB. Rows that repeat key and text count once.
    """
    rows = (labelled.filter(F.col(text).isNotNull()).select(F.col(language).cast("string").alias("y"), F.xxhash64(key, text).alias("h"), F.col(text).alias("t"))
                    .filter("y is not null"))
    place = F.row_number().over(Window.partitionBy("y").orderBy("h"))
    first = stored(rows.select("y", "h").distinct().withColumn("n", place).filter(F.col("n") <= sample), "smallest_hashes")
    sample = min(sample, SAMPLE // max(1, first.select("y").distinct().count()))
    chosen = first.filter(F.col("n") <= sample).select("y", "h")
    # The sample bounds the broadcast.
    rows = rows.join(F.broadcast(chosen), ["y", "h"]).dropDuplicates(["y", "h"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch["t"])
            counts = [np.bincount(slots(raw[a:b], np.array([0, b - a])), minlength=SLOTS + 1)[:SLOTS] for a, b in zip(offsets, offsets[1:])]
            shares = [(c / max(c.sum(), 1)).astype(np.float32).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([batch["y"], pa.array(shares, pa.binary())], names=["y", "x"])

    found = rows.select("y", "t").mapInArrow(run, "y string, x binary").toPandas()
    labels = found["y"].to_numpy(object)
    languages = sorted(set(labels))
    members: dict[str, list[str]] = defaultdict(list)
    for code in languages:
        members[family(code)].append(code)
    families, pairs = sorted(members), [p for f in sorted(members) for p in combinations(members[f], 2)]
    if not languages:
        return LanguageModel([], {}, [], np.zeros((SLOTS + 1, 0)), np.zeros(0))
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(len(found), SLOTS)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x = x * scale
    own = np.array([family(y) for y in labels], object)
    fitted = [support_vector_machine(x, own == f) if len(families) > 1 else np.zeros(SLOTS + 1) for f in families]
    for a, b in pairs:
        duel = (labels == a) | (labels == b)
        fitted.append(support_vector_machine(x[duel], labels[duel] == a))
    w = np.array(fitted).T
    return LanguageModel(families, dict(members), pairs, np.vstack([w[:-1] * scale[:, None], np.zeros(w.shape[1])]).astype(np.float32), w[-1])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column of ``lang_pred`` and ``score`` (0 to 1); texts that are null or have no letter are ``und`` with 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        rows = (m for part in model.margins(texts) for m in part)
        for t, margins in zip(texts, rows):
            known = model.families and t.is_valid and has_letter(t.as_py())
            found.append(model.predict(margins) if known else (UNKNOWN, 0.0))
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["lang_pred", "score"])

    return predict(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs, model).alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")
