"""Pipeline stages on rows with missing and repeated ids. All texts are made up for the tests."""

import random

import corpus_pipeline


def test_stages_tell_rows_apart_by_id_and_text(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d, leak = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(5)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, a), (None, a), (2, a), (3, b), (3, leak), (None, c), (None, c), (None, leak + " end"), (4, None), (4, None), (5, d), (5, d + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = sorted(map(tuple, kept.collect()), key=repr)
    assert [r for r in found if r[0] != 5] == sorted([(1, a), (3, b), (3, leak), (None, c), (4, None)], key=repr)
    assert sum(r[0] == 5 for r in found) == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=repr) == sorted([r for r in rows if leak not in (r[1] or "")], key=repr)


def test_whole_run_keeps_clean_documents_and_extra_columns(spark, tmp_path):
    """Junk, a boilerplate line, a near copy and a leak go; everything else stays and is encoded."""
    rng = random.Random(7)
    prose = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    leak, texts = prose(), {i: prose() for i in range(60)}
    junk = {i: "$$ ## @@ %% " * 30 for i in range(60, 90)}
    special = {90: texts[1] + " end", 91: f"{prose()} {leak} {prose()}", 92: None} | {i: f"{prose()}\nall rights reserved" for i in range(93, 97)}
    rows = [(i, t, "en", f"s{i % 30}", len(t or ""), "mine", "own", 5) for i, t in (texts | junk | special).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, accepted string, row_key string, removed_lines int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) - {92} == {*texts, *range(93, 97)}
    assert all((r.accepted, r.row_key, r.removed_lines) == ("mine", "own", 5) for r in found.values())
    assert [found[i].text.endswith("reserved") for i in range(93, 97)] == [True, False, False, False]
    assert all(len(r.token_ids) >= 4 for r in found.values() if r.text) and found[94].n_chars == len(found[94].text)
