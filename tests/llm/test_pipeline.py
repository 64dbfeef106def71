"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_decides(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices(["ba", "de", "ki", "lo", "mu"], k=4)) for _ in range(5000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    first, passage = prose(200), prose(30)
    texts = [first, first, first.upper(), None, "", "too short", prose(50).replace(" ", "*** "), f"{prose(40)} {passage}", f"{passage} {prose(40)}", *(prose(60) for _ in range(40))]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "more") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, single, cut, mixed = seen
    assert set(good) == set(range(len(texts))) - {3, 4, 5, 6} and set(single) == set(good) - {1, 2}
    assert set(cut) == set(single) and passage in cut[7] and passage not in cut[8]
    assert mixed and set(mixed) <= set(cut)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert "text" not in tokens.columns and tokens.where("size(token_ids) = 0").count() == 0 and tokens.count() >= len(mixed)
    assert corpus_pipeline.good_documents(spark, docs.limit(0), "").count() == 0


def test_mix_keeps_all_documents_of_a_source_with_a_large_enough_part(spark):
    # Made-up documents of ten words: 20 of a source that weighs 5, 10 of one that weighs 2.
    rows = [(i, "word " * 10, "a" if i < 20 else "b") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()} == set(range(30))
