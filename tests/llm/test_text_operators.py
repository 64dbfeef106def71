"""The text operators on small made-up rows, against brute force, exact round trips and odd input."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from trafficlens.llm import bpe, components, fingerprints, language, mixing, passages, quality, sharding, similar, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ba", "de", "ki", "lo", "mu", "né", "ro", "ta"]
ODD = [None, "", " \n\t ", "one", "One two", "a b c d e", "A b c d E", "é" * 60, "x" * 3000, "same words " * 40]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def texts() -> list[str | None]:
    """Made-up texts: odd ones, copies, near copies, shared passages, and the rest unlike one another."""
    long, passage = prose(1, 300), prose(2, 40)
    edited = long.split()
    edited[50] = "other"
    few = [long, long, " ".join(edited), long.upper(), f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{passage} {prose(5, 20)}", f"{prose(6, 20)}\n{passage}"]
    return ODD + few + [prose(10 + i, 12 * i + 3) for i in range(12)] + ["x" * 49, "x" * 50, passage[:50], passage[7:60]]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns that the operators use for themselves are there too, to clash if they can."""
    rows = [(3 * i, t, ["s1", None, "s2"][i % 3], "en", -1, "extra") for i, t in enumerate(texts())]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, runs string").repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_similar_documents_as_by_comparing_all_pairs(documents):
    sets = {}
    for i, text in enumerate(texts()):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[3 * i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = {k: new if v == old else v for k, v in parent.items()}
    found = by_id(similar.similarity_classes(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), parent[i]) for i, s in sets.items()}
    assert similar.similarity_classes(documents.limit(0)).count() == 0


def test_a_passage_that_unlike_documents_share_links_none(spark):
    # Made-up documents with one common passage, a group of near copies, and sets of very different sizes.
    passage, near = prose(50, 60), prose(51, 200)
    rows = [(i, f"{prose(1000 + i, 60 + i % 90)} {passage}") for i in range(1500)]
    rows += [(2000 + i, f"{near} end {i}") for i in range(300)] + [(3000, passage)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert (similar.shingle_levels(df) > 0).sum() > 40
    found = by_id(similar.similarity_classes(df))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 2000 if 2000 <= i < 2300 else i for i, _ in rows}


def test_common_shingles_are_counted_over_all_documents(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(5 + i % 40))) for i in range(4000)]  # made-up: later shingles are rarer
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = similar.shingle_counts(df).collect()
    expected = [(4000 - 100 * j).bit_length() - 1 for j in range(40)]
    assert sorted(r["level"] for r in found) == sorted(expected)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    assert {r["node"]: r["component"] for r in components.components(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages_as_by_all_strings(documents):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        strings, mask = [data[k : k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                mask[k : k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, gone in zip(data, mask) if not gone)
        expected[3 * i] = (len(data), sum(mask), len(re.findall(rb"\x01+", mask)), hashlib.sha256(kept).hexdigest())
    found = by_id(passages.removal_report(documents))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected
    cut = by_id(passages.without_repeats(documents))
    assert cut[0]["text"] is None and cut[3 * len(ODD) + 3]["text"] == "" and cut[0]["runs"] == "extra"
    assert passages.removal_report(documents.limit(0)).count() == 0


def test_quality_counts_and_estimated_rules(spark, documents):
    found = by_id(quality.judged_documents(documents))
    for i, text in enumerate(texts()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        row = found[3 * i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row["kept"] and row["base_failed"])
    # Made-up junk: every word ends in symbols.
    mixed = [(i, prose(i, 80)) for i in range(90)] + [(i, prose(i, 80).replace(" ", "*** ") + "***") for i in range(90, 100)]
    verdicts = by_id(quality.judged_documents(spark.createDataFrame(mixed, "doc_id long, text string")))
    assert {i for i, r in verdicts.items() if not r["kept"]} == set(range(90, 100))
    assert quality.judged_documents(documents.limit(0)).count() == 0


def test_tokens_round_trip_and_equal_the_library(spark, documents):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    coder, tokens, _ = bpe.encoding(ranks)
    assert isinstance(coder, tiktoken.Encoding)
    for i, row in by_id(bpe.tokenize(documents, ranks)).items():
        text = texts()[i // 3] or ""
        assert row["token_ids"] == coder.encode_ordinary(text)
        assert b"".join(tokens[k] for k in row["token_ids"]).decode() == text
    for text in (prose(1, 60_000), "don't \n\n " * 20_000, "  a  b\x1c!  " * 9_000):
        assert "".join(bpe.parts(text)) == text and bpe.encode(coder, text) == coder.encode_ordinary(text)
    # Made-up runs of white space, the longer ones beyond what the library takes at once.
    for space in (" ", "\n", "\t \u3000"):
        for text in (space * 70_000, f"one{space * 70_000}two{space * 70_000}", f"{space * 70_000}!"):
            assert bpe.encode(coder, text) == coder.encode_ordinary(text)
        text = f"one{space * 2_000_000}two" + space * 1_000_010
        assert b"".join(tokens[k] for k in bpe.encode(coder, text)).decode() == text
    digests = by_id(bpe.token_digests(documents, ranks))
    assert digests[0]["n_tokens"] == 0 and digests[0]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()


def test_fingerprints_follow_edits_and_the_next_document(documents):
    found, all_texts = by_id(fingerprints.compare_with_edited(documents)), [t or "" for t in texts()]
    for i, text in enumerate(all_texts):
        following = all_texts[i - 1]  # the next smaller id; after the last the first
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        row = found[3 * i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_next"] <= 1 and (row["near_next"] == 1 or following != text)
    long = 3 * len(ODD)
    assert found[long]["fingerprint"] == found[long + 3]["fingerprint"]
    assert found[long]["near_edited"] > 0.4 > found[long]["near_next"]
    assert fingerprints.compare_with_edited(documents.limit(0)).count() == 0
    assert fingerprints.compare_with_edited(documents.where("doc_id = 27")).count() == 1


def test_fingerprints_cover_texts_that_repeat_themselves():
    # Made-up texts of repeated words and lines; each edited copy has its last third replaced.
    line = prose(31, 12) + "\n"
    repeated = ["same words " * 1500, line * 150, "x" * 9000, prose(32, 900) + line * 60, prose(33, 2000)]
    edited = [t[: len(t) - len(t) // 3] + prose(40 + i, 4000)[: len(t) // 3] for i, t in enumerate(repeated)]
    prints = fingerprints.fingerprints(pa.array(repeated + edited))
    assert all(24 <= len(p.split(":")[1]) <= fingerprints.PIECES for p in prints)
    assert all(0.4 < score < 0.9 for score in fingerprints.likeness(prints[:5], prints[5:]))
    assert prints == [fingerprints.fingerprints(pa.array([t]))[0] for t in repeated + edited]


def test_ranges_stay_small_beside_a_far_off_id(spark):
    ids = spark.range(20_000).union(spark.range(2**62, 2**62 + 1)).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    ranges = fingerprints.with_next(ids).where("NOT guest").groupBy("range").count().collect()
    assert sum(r["count"] for r in ranges) == 20_001 and max(r["count"] for r in ranges) <= 3000


def test_likeness_is_the_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(3)
    words = ["".join(rng.choices("abc", k=rng.randint(0, 64))) for _ in range(80)]
    found = fingerprints.likeness([f"5:{a}:" for a in words[:40]], [f"5:{b}:" for b in words[40:]])
    assert found.tolist() == pytest.approx([1 - distance(a, b) / max(1, len(a), len(b)) for a, b in zip(words, words[40:])])
    assert fingerprints.likeness(["2:a:b"], ["9:a:b"]).tolist() == [0]


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with their own syllables.
    def text(lang, i):
        rng = random.Random(f"{lang}{i}")
        return " ".join("".join(rng.choices({"aa": ["the", "ing", "wh"], "bb": ["eau", "oux", "qué"]}[lang], k=3)) for _ in range(60))

    rows = [(i, text("aabb"[i % 2 * 2 :][:2], i), "aabb"[i % 2 * 2 :][:2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(language.training_windows(df.where("doc_id < 100")))
    held_out = df.where("doc_id >= 100").unionByName(spark.createDataFrame([(300, None, "aa"), (301, "12 !?", "aa"), (302, "", None)], df.schema))
    found = by_id(language.identify(held_out, network))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[100:])
    assert {found[i]["lang_pred"] for i in (300, 301, 302)} == {"und"} and len(found) == 103
    nothing = language.train(language.training_windows(df.limit(0)))
    assert {r["lang_pred"] for r in language.identify(held_out, nothing).collect()} == {"und"}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, ["big", "mid", None][min(2, i // 60)], i % 7 * 30) for i in range(130)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    pieces, sources = mixing.mix(df, mixing.cycle(5, 2, 1), share=1.5, repeats=2.0, block_words=100)
    taken, sizes = Counter(), {i: n for i, _, n in rows}
    of_source = Counter()
    for r in pieces.collect():
        taken[r["doc_id"]] += r["words"]
        of_source[r["source"]] += r["words"]
    targets = {r["source"]: (r["target"], r["size"]) for r in sources.collect()}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(of_source[s] - t) <= 1 and t <= 2 * n for s, (t, n) in targets.items())
    assert all(n <= 2 * sizes[i] for i, n in taken.items())
    again, _ = mixing.mix(df.repartition(5), mixing.cycle(5, 2, 1), share=1.5, repeats=2.0, block_words=100)
    assert sorted(pieces.collect()) == sorted(again.collect())
    assert mixing.mix(df.limit(0), mixing.cycle(1))[0].count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, 10 + i * 37 % 500, i * 37 % 500, i * 37 % 500) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, size long, length long, digest long")
    found = sharding.kd_shards(df, ["length"], ["digest", "doc_id"]).collect()
    sizes, homes = Counter(), {}
    for r in found:
        sizes[r["shard"]] += r["size"]
        homes.setdefault(r["digest"], set()).add(r["shard"])
    assert len(found) == 4000 and set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(len(h) == 1 for h in homes.values())
    same = df.withColumns({"length": F.lit(1).cast("long"), "digest": F.lit(1).cast("long")})  # one group has to be split
    sizes = {r["shard"]: r["n"] for r in sharding.kd_shards(same, ["length"], ["digest", "doc_id"]).groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert sharding.kd_shards(df.limit(0), ["length"], ["digest", "doc_id"]).count() == 0
    assert sharding.kd_shards(df.limit(3), ["length"], ["digest", "doc_id"]).count() == 3


def test_url_rules_and_spreading_trust(spark):
    link = lambda host: f'<a class="x" HREF="https://{host}/p">x</a>'
    pages = spark.createDataFrame([
        (1, "http://Good.com/a?x#y", link("friend.org")), (2, "https://friend.org/b", link("good.com")), (3, "https://www.bad.net/es/1", None),
        (4, "https://farm.io/", link("www.bad.net")), (5, None, "x"), (6, "no-host/path", ""), (7, "https://a.good.com/en/x", ""), (8, "ftp://lonely.de", ""), (9, "https://good.com", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("com/", "allow"), ("good.com/en/", "block"), ("net/es/", "block")], "rule string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(pages, rules).collect()}
    assert found == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("friend.org", "/b", None, "allow"), 3: ("www.bad.net", "/es/1", "net/es/", "block"), 4: ("farm.io", "/", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("a.good.com", "/en/x", "good.com/en/", "block"), 8: ("lonely.de", "", None, "allow"), 9: ("good.com", "", None, found[9][3]),
    }
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_scores_pass_through_domains_without_pages_and_long_chains(spark):
    link = lambda host: f'<a href="https://{host}/">x</a>'
    pages = [(0, "https://example.net/es/", ""), (1, "https://m.x.example.net/", ""), (2, "https://farm2.io/", link("example.net"))]
    pages += [(i, f"https://farm{i}.io/", link(f"farm{i - 1}.io")) for i in range(3, 20)]
    rules = spark.createDataFrame([("net/es/", "block")], "rule string, verdict string")
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert len(found) == 20 and {r["verdict"] for r in found} == {"block"}


def test_stray_links_and_shared_domains_spread_no_distrust(spark):
    # Made-up pages: a site with one bad link among many, a link farm, and strangers under one domain for everybody.
    link = lambda host, times=1: f'<a href="https://{host}/">x</a>' * times
    pages = spark.createDataFrame([
        (1, "https://bad.net/es/", ""), (2, "https://big.org/", link("bad.net") + link("neutral.org", 500)), (3, "https://neutral.org/", ""),
        (4, "https://farm.io/", link("bad.net", 3) + link("neutral.org", 2)), (5, "https://bad.azure.net/es/", ""), (6, "https://good.azure.net/", ""),
        (7, "https://farm2.io/", link("farm.io")), (8, "https://bad.net/", ""), (9, "https://www.bad.net/", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/es/", "block")], "rule string, verdict string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge(pages, rules).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {1, 4, 5, 7, 8, 9}


def test_spread_scores_are_personalised_pagerank(spark):
    rng = random.Random(6)
    links = Counter((rng.randrange(12), rng.randrange(12)) for _ in range(40))
    links = {(a, b): n for (a, b), n in links.items() if a != b}
    seeds = {"trust": {0: 2, 3: 1}, "distrust": {5: 1}}
    found = urls.spread_scores(
        spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in links.items()], "from string, to string, links long"),
        spark.createDataFrame([(kind, f"h{h}", n) for kind, hosts in seeds.items() for h, n in hosts.items()], "kind string, host string, weight long"),
    ).collect()
    for kind, edges in (("trust", links), ("distrust", {(b, a): n for (a, b), n in links.items()})):
        out = Counter()
        for (a, _), n in edges.items():
            out[a] += n
        start = {h: n / sum(seeds[kind].values()) for h, n in seeds[kind].items()}
        scores = dict(start)
        for _ in range(200):
            after = {h: (1 - urls.DAMPING) * s for h, s in start.items()}
            for (a, b), n in edges.items():
                after[b] = after.get(b, 0) + urls.DAMPING * scores.get(a, 0) * n / out[a]
            scores = after
        assert {r["host"]: r[kind] for r in found if r[kind]} == {f"h{h}": pytest.approx(s, rel=0.02) for h, s in scores.items() if s}


def test_any_stretch_of_a_mix_holds_the_sources_by_weight(spark):
    rows = [(i, "abc"[i % 3], 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    pieces, sources = mixing.mix(df, mixing.cycle(5, 2, 1), share=0.9, repeats=2.0, block_words=100)
    wanted = {r["source"]: r["target"] for r in sources.collect()}
    order = sorted(pieces.groupBy("position", "source").agg(F.sum("words").alias("words")).collect())
    for start in range(0, len(order) - 200, 100):
        words = Counter()
        for r in order[start : start + 200]:
            words[r["source"]] += r["words"]
        assert all(abs(words[s] / sum(words.values()) - n / sum(wanted.values())) < 0.03 for s, n in wanted.items())
