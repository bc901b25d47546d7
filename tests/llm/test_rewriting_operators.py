"""Fill-in-the-middle samples, repeated passages and fingerprint groups against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from scanfold.llm import fill_middle, periodic_runs, simhash_groups

ODD = [None, "", " \n\t", "?!", "one", "One  TWO\nthree", "naïve 日本 ΑΣ ß text", "<P>marked", "a" * 5000, "word " * 6000]
DOCS = "doc_id long, text string, lang string, sample string, form string, runs string, print string, key string, value string"


def documents(spark, texts):
    return spark.createDataFrame([(None if i == 9 else i, t, "en", *"uvwxyz") for i, t in enumerate(texts)], DOCS).repartition(3)


def random_text(rng, parts, size):
    return "".join(rng.choice(parts) for _ in range(rng.randrange(size)))


def expected_sample(key, text, pattern):
    """The sample's columns, from the list of all units."""
    text = text or ""
    units = re.findall(pattern, text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [("words", "[A-Za-z]+|[^A-Za-z]"), ("characters", ".")])
def test_samples_equal_cuts_in_a_list_of_units(spark, unit, pattern):
    rng = random.Random(1)
    texts = ODD + [random_text(rng, ["ab", "c", " ", "\n", "é", "日", "7", "Z", "<", "S>", " "], 90) for _ in range(300)]
    found = fill_middle.fill_in_middle(documents(spark, texts), unit=unit).withColumn("restored", fill_middle.restored()).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert (row.units, row.form, row.prefix_chars, row.middle_chars, row.sample) == expected_sample(row.doc_id, row.text, pattern)
        assert row.restored == (row.text or "") and row.value == "z"


def test_sample_digests(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in fill_middle.sample_digests(spark, str(tmp_path)).collect():
        n, form, prefix, middle, sample = expected_sample(row.doc_id, ODD[row.doc_id], "[A-Za-z]+|[^A-Za-z]")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (sample, ODD[row.doc_id] or "")]
        assert list(row) == [row.doc_id, n, form, prefix, middle, *digests]


def all_runs(words):
    """Every stretch that keeps a period, with its smallest one."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(6, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words(rng):
    words = []
    for _ in range(rng.randrange(12)):
        words += [rng.choice("abcd") for _ in range(rng.randrange(1, 6))] * rng.choice([1, 1, 2, 5, 9])
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(3000):
        words = repeating_words(rng)
        assert periodic_runs.find_runs([w.encode() for w in words]) == all_runs(words)


def test_long_repeating_texts_need_no_quadratic_work():
    words = [b"%d" % (i % 3) for i in range(200_000)]
    assert periodic_runs.find_runs(words) == [(0, 200_000, 3)]
    phrase = [b"the", b"same", b"five", b"words", b"again"]
    scattered = [word for i in range(20_000) for word in (b"%d" % i, *phrase)]
    assert periodic_runs.find_runs(scattered) == []


def test_run_digests(spark):
    rng = random.Random(4)
    texts = ODD + [rng.choice([" ", "\n ", "\t"]).join(repeating_words(rng)) for _ in range(200)]
    found = {}
    for row in periodic_runs.run_digests(documents(spark, texts)).collect():
        found[row.doc_id] = row
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {at for start, length, q in runs for at in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (
            "".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for at, w in enumerate(words) if at not in gone))]
        row = found[None if i == 9 else i]
        assert list(row)[1:] == [len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests]


def test_some_mask_misses_any_two_bits():
    masks = simhash_groups.covering_masks()
    assert len(masks) == 7 and all(any(not mask & (1 << a | 1 << b) for mask in masks) for a, b in combinations(range(64), 2))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(prints):
    """The smallest place that each one reaches over differences of two bits or fewer."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return [find(i) for i in range(len(prints))]


def test_groups_equal_all_pairs_of_fingerprints(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([40, 200, 400]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    groups = linked(prints)
    assert len(set(groups)) < len(set(prints))
    rows = simhash_groups.similar_fingerprints(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows if r.doc_id is not None) == [
        (i, f"{prints[i]:016x}", groups[i]) for i in range(len(texts)) if i != 9]
    assert simhash_groups.similar_fingerprints(documents(spark, texts).limit(0)).count() == 0


def test_links_join_dense_groups(spark):
    """Numbers around one centre, and a chain in which only neighbours are close."""
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)}
    chain = rng.getrandbits(64)
    for bit in range(0, 60, 2):
        chain ^= 3 << bit
        prints.add(chain)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash_groups.close_links(spark.createDataFrame(signed, "print long")).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    from_links, groups = simhash_groups.components(spark.createDataFrame(links, "a long, b long")).groupBy("component").agg(F.count("*")).count(), linked(prints)
    assert from_links == len({g for i, g in enumerate(groups) if groups.count(g) > 1})
