"""Text-corpus operators against brute force, exact round trips and rows with nulls, repeats and clashing columns.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import hashlib
import os
import random
import re

import numpy as np
import pytest

from aulaspark.llm import (
    bpe, components, extraction, lines, merkle, mixing, quality, queries, simhash, toxicity, urls, vectors)

DOCS = "doc_id bigint, text string, source string"
WORDS = [a + b for a in "ba do ki lu me no pa ri su ta".split() for b in "ba do ki lu me no pa ri su ta".split()]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Odd rows first, then random lines with exact and near copies."""
    rnd = random.Random(5)
    line = lambda: " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(3, 40)))
    rows = [(0, None, None), (1, "", "a"), (2, " \n\t ", "a"), (3, "one", "b"), (4, "x" * 50_000, "b"),
            (5, "é 中文 😀\x1c\x85", None)]
    made = [[line() for _ in range(4)] for _ in range(60)]
    for i in range(60):
        near = " ".join(w if rnd.random() > 0.03 else "new" for w in " \n ".join(made[i]).split(" "))
        rows += [(10 + 3 * i, "\n".join(made[i]), "a"), (11 + 3 * i, near, "b"), (12 + 3 * i, "\n".join(made[i // 9]), "c")]
    return [*rows, rows[3], rows[10]]


def _linked(count: int, near) -> list[int]:
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if group[i] != group[j] and near(i, j):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_masks_cover_every_three_bits():
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    rnd = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << i for i in rnd.sample(range(64), 3))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("max_bucket", [8192, 2])
def test_near_duplicates(spark, texts, max_bucket):
    found = simhash.near_duplicates(spark.createDataFrame(texts, DOCS), max_bucket=max_bucket).collect()
    values = [simhash.fingerprint(t) for _, t, _ in texts]
    ids = [t[0] for t in texts]
    groups = _linked(len(ids), lambda i, j: (values[i] ^ values[j]).bit_count() <= 3)
    least = {g: min(i for i, h in zip(ids, groups) if h == g) for g in groups}
    assert sorted(map(tuple, found)) == sorted((i, f"{v:016x}", least[g]) for i, v, g in zip(ids, values, groups))
    kept = simhash.drop_near_duplicates(spark.createDataFrame(texts, DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())


def test_near_duplicates_that_share_an_id(spark):
    rnd = random.Random(8)
    one, two, three = (" ".join(rnd.choice(WORDS) for _ in range(40)) for _ in range(3))
    rows = [(1, one, "a"), (2, one, "b"), (2, two, "b"), (2, two, "b"), (3, two, "c"), (3, three, "c"), (None, one, "d")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[5], rows[6]], key=str)
    found = simhash.near_duplicates(spark.createDataFrame(rows[:6], DOCS)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (2, 1), (2, 2), (2, 2), (3, 2), (3, 3)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("min_words, within", [(None, True), (8, False)])
def test_repeated_lines(spark, texts, min_words, within):
    def tokens(line: str) -> set:
        if min_words:
            own = {*re.findall(r"[^\W_]+", line.lower())}
            return own if len(own) >= min_words else set()
        w = re.findall(r"[^\x20\x09-\x0D]+", line)
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    seen, want = [], {}
    for key, text, _ in sorted({t for t in texts if t[1]}):
        for at, line in enumerate(text.split("\n")):
            own = tokens(line)
            if own and any(5 * len(own & s) >= 4 * len(own | s) for k, s in seen if within or k < key):
                want.setdefault(key, []).append(at)
            seen += [(key, own)] if own else []
    docs = spark.createDataFrame(texts, DOCS).selectExpr("*", "1 as removed")
    out = lines.drop_repeated_lines(docs, min_words, within).collect()
    assert {r["doc_id"]: [x["line"] for x in r["removed"]] for r in out if r["removed"]} == want
    assert len(out) == len(texts) and len(want) > 60
    for r in out:
        text = next(t for k, t, _ in texts if k == r["doc_id"])
        gone = want.get(r["doc_id"], [])
        assert r["text"] == (text if text is None else "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in gone))


def test_short_lines_that_repeat(spark):
    rows = [(1, "All rights reserved.\n\nOne two three four five six\nEnd", "a"),
            (2, "Other words\n\n All  rights reserved.\nEnd\nEnd of it", "a"),
            (3, "All rights reserved.\n\nOne two three four five six\nEnd", "b")]
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {1: rows[0][1], 2: "Other words\n\nEnd of it", 3: ""}


def test_every_token_counts_for_rarity(spark):
    often = spark.createDataFrame([([5, 7 + i],) for i in range(40)], "tokens array<bigint>")
    rank = lines.rarity_ranks(often)
    assert often.where(rank(often["tokens"][0]) > rank(often["tokens"][1])).count() == 40


def test_bits_tell_long_lines_apart(spark):
    # Made-up sets of 200 tokens; the near one differs from the first in two.
    rnd = random.Random(3)
    one, other = ([rnd.getrandbits(63) for _ in range(200)] for _ in range(2))
    sets = spark.createDataFrame([(one,), ([*one[1:], 5],), (other,)], "tokens array<bigint>")
    few, more = zip(*sets.select(lines.token_bits(sets["tokens"]), lines.more_bits(sets["tokens"])).collect())
    differ = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    assert differ(few[:1], few[1:2]) <= 2 and differ(more[0], more[1]) <= 2
    assert differ(few[:1], few[2:]) > 15 and differ(more[0], more[2]) > 60


def test_lines_that_meet_in_a_crowd(spark, monkeypatch):
    # Made-up lines: all hold one passage, every third nearly repeats the line before.
    passage = " ".join(f"p{i}" for i in range(12))
    own = lambda i: " ".join(f"w{i - (i % 3 == 2)}x{n}" for n in range(30))
    rows = [(i, f"{passage} {own(i)}" + " end" * (i % 3 == 2), "a") for i in range(60)]
    monkeypatch.setattr(lines, "CROWD", 2)
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["removed"][0]["of_doc_id"] for r in out if r["removed"]} == {i: i - 1 for i in range(2, 60, 3)}


def test_fingerprints_and_edits(spark):
    rows = [("a b\nc d\n\ne f\ng", "a b\nc d\n\ne f\nh"), ("same\n", "same\n"), (None, ""), ("a", "a\nb")]
    df = spark.createDataFrame(rows, "x string, y string")
    a, b = merkle.merkle_tree(df["x"]), merkle.merkle_tree(df["y"])
    out = df.select((merkle.fingerprint(df["x"]) == merkle.fingerprint(df["y"])).alias("same"),
                    merkle.changed_paragraphs(a, b).alias("edits")).collect()
    assert [r["same"] for r in out] == [False, True, True, False]
    assert [[tuple(e) for e in r["edits"]] for r in out] == [[(1, 2)], [], [], [(0, 1)]]


def test_branches_of_documents_and_edited_copies(spark, sf0001):
    sha = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    rows = queries.text_fingerprints(spark, sf0001).collect()
    assert rows
    for r in rows:
        for print_, sections in ((r["fingerprint"], r["sections"]), (r["edited_fingerprint"], r["edited_sections"])):
            assert all(s["digest"] == sha(s["paragraphs"]) for s in sections)
            assert print_[:64] == sha(s["digest"] for s in sections)


def test_different_long_texts_share_no_marks(spark):
    rows = [tuple("\n".join(f"{side} {i}" for i in range(5000)) for side in "ab")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(merkle.likeness(merkle.fingerprint(df["x"]), merkle.fingerprint(df["y"]))).first()[0] == 0


def test_next_document(spark):
    ids = [5, -3, 700, 90_000, 90_001, 512, 511, None]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    order = sorted((i for i in ids if i is not None), reverse=True) + [None]
    got = {r["text"]: r["next_text"] for r in merkle.with_next(df, ["text"]).collect()}
    assert got == {str(i): str(order[(n + 1) % len(order)]) for n, i in enumerate(order)}


def test_mix(spark, texts):
    mixed = mixing.mix_sources(spark.createDataFrame(texts, DOCS))
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(spark.createDataFrame(texts, DOCS)).collect()))
    assert all(r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= mixing.BLOCK_WORDS
    taken = mixing.take_mix(mixed, ["doc_id", "text"]).collect()
    assert sum(len(r["text"].encode().split()) for r in taken) == sum(r["taken"] for r in rows)


def test_apportionment_gives_seats_by_highest_quotient(spark):
    votes = [53_000, 24_000, 23_000, 10, 0]
    seats = [0] * 5
    for _ in range(37):
        seats[max(range(5), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))] += 1
    df = spark.createDataFrame([("g", i, float(v)) for i, v in enumerate(votes)], "g string, k int, v double")
    from pyspark.sql import functions as F
    out = mixing.apportion(df, ["g"], ["k"], "v", F.lit(37), "n").orderBy("k").collect()
    assert [r["n"] for r in out] == seats


@pytest.mark.parametrize("components", [vectors.TASK_COMPONENTS, 300])
def test_nearest_vectors(spark, monkeypatch, components):
    monkeypatch.setattr(vectors, "TASK_COMPONENTS", components)
    rnd = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rnd.normal(size=12).round(1)]) for i in range(300)]
    rows += [rows[3], rows[3], (4, rows[5][1])]  # rows that repeat an id are candidates like any other
    rows += [(i, [float(x) for x in (rnd.normal(size=5) * size).round()]) for i, size in zip(range(1000, 1090), [1e6, 3, 1e12] * 30)]
    odd = [(900, None), (950, []), (951, [float("nan")] * 12), (952, [None] * 12), (953, [1.0]), (None, rows[0][1])]
    whole = vectors.quantized(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"))
    out = vectors.nearest_vectors(whole, whole.where("vec_id % 50 = 0"), k=5).collect()
    x = [(i, [math.floor(256 * c) for c in v]) for i, v in rows]
    want = []
    for q, own in x:
        if q % 50 == 0:
            scores = [(sum(a * b for a, b in zip(own, v)), i) for i, v in x if i != q and len(v) == len(own)]
            best = sorted((-max(-(1 << 63), min(s, (1 << 63) - 1)), i) for s, i in scores)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, out)) == sorted(want)


def test_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x", "allow")],
                                  "host string, path string, verdict string")
    want = {"http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "http://c.b.a.com/x/": (
        "c.b.a.com", "/x/", "b.a.com/x", "allow"), "//a.com/x/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "s://xa.com/x/": ("xa.com", "/x/", "com/", "allow"), "s://a.org#/x/": ("a.org", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow")}
    df = spark.createDataFrame([(u, "clash") for u in [*want, None]], "url string, host string")
    out = urls.judge_urls(df, rules).collect()
    assert len(out) == len(want) + 1
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == want[r["url"]] for r in out)


PAGE = """<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body class="home">
<header><a href=/>Logo</a></header><div id="topNav"><ul><li>Menu<li>More</ul></div><div class="cookie-notice">Cookies!</div>
<div class="text"><h1>A &amp; B{n}</h1><p>First   <b>bo</b>ld&nbsp;line<p>Second<br>line {n}<form>mail<input></form></div>
<div class="x1">Read this too</div><section id="comments"><article>Nice!</article></section><footer>(c)</footer></body></html>"""


def test_main_text(spark):
    pages = [(i, "http://h.com/", PAGE.replace("{n}", str(i))) for i in range(30)]
    pages += [(90, None, None), (91, "http://h.com/", ""), (92, "x://i/", "<main><p>Cut &am"), (93, "x://i/", "<p>a<p")]
    out = {r["page_id"]: (r["text"], r["n_chars"]) for r in extraction.extract_main_text(
        spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "1 as text")).collect()}
    assert out[7][0] == "A & B7 First bold line Second line 7"
    assert [out[i] for i in (90, 91, 92, 93)] == [("", 0), ("", 0), ("Cut &am", 7), ("a", 1)]


@pytest.fixture(scope="module")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("limit", [0, 300])
def test_tokens_beyond_the_limits(ranks, monkeypatch, limit):
    """Pieces that come after the kept states, pairs and pieces are full get the same tokens."""
    tiktoken = pytest.importorskip("tiktoken")
    for name in ("MAX_STATES", "MAX_PAIRS", "MAX_PIECES"):
        monkeypatch.setattr(bpe, name, limit)
    with open(ranks, "rb") as f:
        known = bpe.read_ranks(f.read())
    encoding = tiktoken.Encoding("own", pat_str=r"\s+|\S+", mergeable_ranks=known, special_tokens={})
    rnd, own = random.Random(3), bpe.Transducer(known)
    for _ in range(3000):
        piece = "".join(rnd.choice("aeinorstuhl.é中1") for _ in range(rnd.randint(1, 60)))
        assert list(own.encode_piece(piece)) == encoding.encode_ordinary(piece)
        text = f"{piece} {piece}"
        assert "".join(own.decode(own.encode(text))) == text
    assert len(own.states) <= limit + 1 and len(own.pieces) <= limit


def test_tokens(spark, texts, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    with open(ranks, "rb") as f:
        known = bpe.read_ranks(f.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    out = bpe.encode_documents(spark.createDataFrame(texts, DOCS).selectExpr("*", "1 as n_tokens"), ranks).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r["token_ids"] == encoding.encode_ordinary(r["text"] or "") and r["n_tokens"] == len(r["token_ids"])
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    rnd, own = random.Random(2), bpe.Transducer(known)
    for _ in range(2000):
        text = "".join(rnd.choice("aeinorstu  \n'.é中\x1c1") for _ in range(rnd.randint(0, 80)))
        assert list(own.encode(text)) == encoding.encode_ordinary(text)
        assert "".join(own.decode(own.encode(text), chunk=3)) == text


def test_gradients_of_the_quality_model():
    rnd = np.random.default_rng(1)
    bags = [np.abs(rnd.normal(size=(n, quality.FEATURES))) for n in (1, 3, 2)]
    labels, starts = np.array([0.0, 1.0, 1.0]), np.array([0, 1, 4])
    model = quality.train([], np.zeros(0))
    model.weights["judge"] = rnd.normal(size=quality.HIDDEN)
    x = np.concatenate(bags)

    def loss() -> float:
        p = model.forward(x, starts)["p"]
        return -float(np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for name, slopes in model.gradients(x, starts, labels).items():
        at = tuple(0 for _ in slopes.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slopes[at]) < 1e-5, name
        model.weights[name][at] += 1e-5


def _auc(scores: list[float], labels: list[int]) -> float:
    good, bad = ([s for s, y in zip(scores, labels) if y == v] for v in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy(spark, data_root, kind):
    size = {"quality": "sf0.01", "toxic": "sf0.1"}[kind]  # toxic words are many, and each is rare
    read = lambda name: spark.read.parquet(os.path.join(data_root, size, f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    train = labels.where("doc_id % 3 <> 0")
    if kind == "quality":
        scored = quality.score_quality(documents, quality.fit_quality(documents, train)).withColumnRenamed(
            "quality_score", "score")
    else:
        scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, train)).withColumnRenamed(
            "toxicity", "score")
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").select("score", kind).collect()
    assert _auc([r["score"] for r in rows], [r[kind] for r in rows]) > 0.85


def test_every_marking_term_counts(spark):
    marking = [f"{a}{b}" for a in WORDS for b in range(25)]
    rows = [(i, " ".join(marking) if i < 20 else "plain words", "a") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(80)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), labels)
    assert set(marking) <= set(model.terms) and len(marking) == 2500


def test_nearest_examples_are_exact():
    rnd = random.Random(4)
    terms = {f"t{i}": 1 + rnd.random() for i in range(12)}
    examples = [(i, rnd.randint(0, 1), {t: rnd.randint(1, 4) for t in rnd.sample(range(12), rnd.randint(0, 4))})
                for i in range(1500)]
    model = toxicity.build_model(terms, examples)
    dense = np.zeros((1500, 12))
    for i, _, counts in examples:
        if counts:
            at, weights = toxicity.unit_vector(counts, model.idf)
            dense[i, at] = weights
    for i in range(0, 1500, 50):
        at, weights = toxicity.unit_vector(examples[i][2], model.idf)
        if len(at):
            _, scores = model.neighbours(at, weights)
            assert np.allclose(scores, np.sort(dense[:, at] @ weights)[::-1][: len(scores)])


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert not simhash.near_duplicates(none).count() and not lines.drop_repeated_lines(none).count()
    assert not mixing.mix_sources(none).count() and not merkle.with_next(none, ["text"]).count()
    assert not bpe.encode_documents(none, ranks).count()
    assert not toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count()
    assert not quality.score_quality(none, quality.fit_quality(none, labels)).count()
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert not extraction.extract_main_text(pages).count()
    whole = vectors.quantized(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert not vectors.nearest_vectors(whole, whole).count()
    one = spark.createDataFrame([(1, "a b", None)], DOCS)
    assert toxicity.score_toxicity(one, toxicity.fit_toxicity(one, labels)).first()["toxicity"] == 0
