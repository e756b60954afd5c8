"""Operators on documents and pages, with odd rows: NULL, empty and very long
texts, repeated rows, clashing extra columns and empty tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditwh.llm import mixing, near_duplicates, packing, range_coder, token_files, toxicity, url_rules
from creditwh.llm.block_labeller import BlockLabeller
from creditwh.llm.html_blocks import page_blocks
from creditwh.llm.main_text import main_text
from creditwh.llm.shingles import word_shingles
from creditwh.llm.token_ids import WordEncoder, byte_encoder, word_encoder

#: Columns that a caller may have besides doc_id and text.
EXTRA = "doc_id long, text string, source string, row long, key string, size int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: random words, exact and near copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(300)]
    base = [rng.choices(words, k=rng.randint(30, 120)) for _ in range(25)]
    near = []
    for text in base[:12]:
        for edits in (0, 1, 2, 4, 8):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            near.append(copy)
    odd = [None, "", " \n\t ", "one", "one", "two words", "Two  WORDS", "it's. A,b c!! 12", "x" * 5000]
    return [" ".join(t) for t in base + near] + odd + [" ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i % 2, "k", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "lost", "s1", 1, "k", 1)], EXTRA).repartition(3).cache()


def test_near_duplicates_match_brute_force(docs, texts):
    sets = [set(word_shingles(text, 3).tolist()) for text in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=3, percent=85).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(label))
    assert all(got[i].n_shingles == len(s) and got[i].kept == (label[i] == i) for i, s in enumerate(sets))


def test_copies_are_found_among_texts_with_a_common_passage(spark):
    # Made-up texts: all share a passage that makes them 0.77 alike; 2i and 2i + 1 are 0.87 alike for i < 100.
    passage = [f"p{i}" for i in range(174)]
    rows = []
    for i in range(1500):
        shared = 12 if i < 200 else 0
        own = [f"c{i // 2}x{n}" for n in range(shared)] + [f"o{i}x{n}" for n in range(26 - shared)]
        rows.append((i, " ".join(passage + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, width=1, percent=85).collect()}
    assert got == {i: i - i % 2 if i < 200 else i for i in range(1500)}


def test_one_document_of_each_group_stays(docs, texts):
    repeated = docs.unionAll(docs.filter("doc_id = 3"))
    kept = near_duplicates.without_near_duplicates(repeated, width=3, percent=85)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 3 in ids and 25 not in ids  # 25 is a copy of 0
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name, encoder", [("word_bpe_49k.json", word_encoder), ("byte_bpe_50k.json", byte_encoder)])
def test_encoders_give_the_ids_of_the_tokenizer(texts, name, encoder):
    plain = Tokenizer.from_file(tokenizer(name))
    special = [token.content for token in plain.get_added_tokens_decoder().values()]
    samples = texts[-12:] + ["don't  stop.Now\r\n\r\n", "Été, Ñ. ΑΣ 中文", "<|endoftext|>", "a.,b ..c", "a <| b"]
    samples += [text for s in special[:3] + special[-3:] for text in (s, f"a {s} b", f"A.{s.upper()}{s}\n c")]
    for text in samples:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert encoder(tokenizer(name))(text).tolist() == expected


def test_texts_encoded_together_share_the_work_for_their_words(texts, monkeypatch):
    path = tokenizer("word_bpe_49k.json")
    encoder, plain = WordEncoder(path), Tokenizer.from_file(path)
    worked_out = []
    ids_of_words = encoder._ids_of_words
    monkeypatch.setattr(encoder, "_ids_of_words", lambda words: worked_out.extend(words.to_pylist()) or ids_of_words(words))
    # Made up for the test, with odd white space and control characters.
    odd = ["10\u00a0km don't\x85stop", "a\x1cb\x00c ²½ª", "'S'll!'d", "İΣ ΑΣ e\u0301 \u0301e", "b <|endoftext|> b", "中文 中文"]
    together = [*texts, *odd, *texts]
    for text, ids in zip(together, encoder.encode_all(together), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids
    assert len(worked_out) == len(set(worked_out)) < 1000


@pytest.mark.parametrize(
    "ids",
    [[], [7], [3] * 5000, list(range(600)), [2**20, 0] * 300, np.random.default_rng(1).zipf(1.3, 20_000) % 49_408],
)
def test_blocks_come_back_exactly(ids):
    data = range_coder.encode_block(np.array(ids, np.uint32))
    assert range_coder.decode_block(data).tolist() == list(ids)
    damaged = bytearray(data)
    damaged[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_block(bytes(damaged))


def test_token_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    token_files.write_token_ids(docs, tokenizer("word_bpe_49k.json"), f"{tmp_path}/ids")
    rows = {r.doc_id: r for r in token_files.read_token_ids(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*word_encoder(tokenizer("word_bpe_49k.json"))(text).tolist(), 2]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_ids(docs.limit(0), tokenizer("word_bpe_49k.json"), f"{tmp_path}/none")
    assert token_files.token_id_digests(spark, f"{tmp_path}/none").count() == 0


def test_packing_is_gapless_and_tight(docs, texts):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    for i, text in enumerate(texts):
        ids = np.append(byte_encoder(tokenizer("byte_bpe_50k.json"))(text), 2).astype("<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
        assert all(r.length == 1024 for r in pieces[1:])
    assert packing.pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 60, 400)
    capacities = np.array([100, 4, 5000])
    sequence, _ = packing.best_fit(lengths, capacities, rule, np.ones(3))
    for measure, most in zip((lengths, np.ones_like(lengths), lengths**2), capacities):
        assert np.bincount(sequence, measure).max() <= most


def test_mixture_meets_its_targets(docs, texts):
    docs, texts = docs.filter("length(text) < 100000 OR text IS NULL"), texts[:-1]  # one text outweighs the others
    plan = mixing.plan_mixture(docs, shards=4)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mixture(docs, shards=4).collect()))
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size and len(r.shards) <= 2 for r in rows)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 120  # one document
    mixed = mixing.mixed_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def test_a_very_long_document_leaves_no_source_short(spark):
    rows = [(i, "a b c d e f g h i j", "s") for i in range(5000)] + [(5000, "w " * 25_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2)
    for seed in range(4):
        plan = mixing.plan_mixture(docs, share=0.6, repeats=1, shards=4, seed=seed)
        assert 45_000 - 10 < plan.agg(F.sum("taken")).first()[0] <= 45_000
        assert plan.filter("exists(shards, s -> s >= 4)").isEmpty()


def test_every_site_may_be_a_source(spark):
    docs = spark.range(150_000).selectExpr("id AS doc_id", "'a b c d' AS text", "CAST(id AS STRING) AS source")
    plan = mixing.plan_mixture(docs, weights=(3, 1), repeats=2)
    taken = plan.groupBy("target", F.size("shards").alias("copies")).count().collect()
    assert sorted((r.copies, r["count"], r.target) for r in taken) == [(1, 75_000, pytest.approx(4)), (2, 75_000, pytest.approx(8))]
    per_shard = plan.select(F.explode("shards").alias("shard")).groupBy("shard").count().toPandas()["count"]
    assert len(per_shard) == mixing.SHARDS and np.ptp(per_shard) <= 1


def test_targets_share_out_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([(10, 5.0), (100, 2.0), (100, 1.0)], "source_size long, weight double")
    found = [r.target for r in mixing.targets(sources, 315, 2).orderBy(F.desc("weight")).collect()]
    assert found == pytest.approx([20, 590 / 3, 295 / 3])
    quotas = mixing.shard_quotas(np.array([7, 0, 30]), 5, np.random.default_rng(0))
    assert quotas.sum(axis=0).tolist() == [7, 0, 30] and np.ptp(quotas.sum(axis=1)) <= 1


def test_toxicity_is_learned_from_positives(spark):
    # Made-up texts: the invented insults "grobnik" and "slemur" mark toxic ones.
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(200)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=40)
        if i % 6 == 0:
            text[rng.randrange(40)] = rng.choice(["grobnik", "Slemur,", "slemurs"])
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    rows += [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id % 3 != 1").select("doc_id", "toxic")
    scored = docs.withColumn("score", toxicity.toxicity_score(docs, labels)).collect()
    held = [r for r in scored if r.doc_id % 3 == 1 and r.toxic is not None]
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in held)
    assert right / len(held) > 0.95 and all(0 <= r.score <= 1 for r in scored)
    nothing = docs.withColumn("score", toxicity.toxicity_score(docs, labels.limit(0)))
    assert nothing.filter("score != 0").count() == 0


def test_url_rules_come_first_and_longest_wins(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "www.a.com", "/x/"), ("block", "net", "/")]
    urls = {
        "http://A.com/x/1": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://www.a.com/x/": ("www.a.com", "/x/", "www.a.com/x/", "allow"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://b.net?q=http://c.com/": ("b.net", "", None, None),
        "//c.com/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x") for i, url in enumerate(urls)] + [(100 + i, f"http://spam{i}.net/casino/{i}", "x") for i in range(50)]
    pages = spark.createDataFrame(rows + [(500, "http://new.org/casino/9", "x")], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict)
    assert len(got) == len(rows) + 1 and got[500].rule is None and got[500].verdict == "block"  # as other casinos
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_every_frequent_token_can_decide(spark):
    """A word that always meant block does so among many other telling words."""
    rng = random.Random(6)
    telling = [f"word{n}" for n in range(60)]
    rows = []
    for i in range(4000):
        blocked = rng.random() < 0.5
        words = rng.sample(telling[:30] if blocked else telling[30:], 3)
        rows.append((i, f"http://h{i}.{'net' if blocked else 'com'}/" + "/".join([*words, "casino"][: 3 + (blocked and i % 10 == 0)])))
    pages = spark.createDataFrame([*rows, (-1, "http://new.org/casino/x")], "page_id long, url string")
    judged = url_rules.judge_urls(pages, [("allow", "com", "/"), ("block", "net", "/")])
    assert judged.filter("page_id = -1").first().verdict == "block"


def test_learned_verdicts_equal_brute_force(spark):
    """Every combination of a URL's words is counted in the examples that given rules decide."""
    rng = random.Random(7)
    words = [f"path {w}" for w in "abcdefg"]
    examples, asked, urls = [], {}, []
    for i in range(700):
        some = {w for w in words if rng.random() < 0.35}
        some |= {"path twin"} if "path a" in some else set()  # always beside another
        path = "/".join(w[5:] for w in sorted(some, key=lambda w: rng.random()))
        if i < 500:
            blocked = rng.random() < (0.9 if "path b" in some else 0.4 if "path a" in some else 0.1)
            examples.append((some, "block" if blocked else "allow"))
            urls.append((i, f"http://{'bad' if blocked else 'good'}.x/{path}"))
        else:
            asked[i] = some
            urls.append((i, f"http://new.y/{path}"))
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = url_rules.judge_urls(pages, [("allow", "good.x", "/"), ("block", "bad.x", "/")], support=0.05, confidence=0.7)
    # The host names go with the verdicts, but no URL in question has them.
    for row in found.filter("page_id >= 500").collect():
        best = None
        for size in range(1, len(asked[row.page_id]) + 1):
            for combination in itertools.combinations(sorted(asked[row.page_id]), size):
                verdicts = [verdict for some, verdict in examples if some >= set(combination)]
                for verdict in ("allow", "block"):
                    support = verdicts.count(verdict) / len(examples)
                    if verdicts and support >= 0.05 and verdicts.count(verdict) / len(verdicts) >= 0.7:
                        rule = (verdicts.count(verdict) / len(verdicts), support, verdict)
                        best = max(best, rule) if best else rule
        assert row.verdict == (best[2] if best else "allow")


def test_blocks_of_broken_markup():
    page = "a &lt; b<p>x<b>y</b>&amp;<br>z<p>q<!-- <p>no --><script>'</p>'</script> r<li><a href='>'>l</a></ul>\n"
    assert [b.text for b in page_blocks(page)] == ["a < b", "xy& z", "q r", "l"]
    assert page_blocks(None) == [] and page_blocks("<p") == []


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<svg/>b</p><p>c</p><svg><text>no</text></svg>", ["ab", "c"]),
        ("<p>a<svg-icon></svg-icon></p><p>b</p>", ["a", "b"]),
        ("<p>a <svg viewBox='0 0'><g><path d='M0'/></g><text>no</text></svg>b</p>", ["a b"]),
        ("<div><p>a<svg><path></p><p>b</p></div><p>c</p>", ["a", "b", "c"]),
        ("<svg><path><p>a</p>", ["a"]),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds<math/>.</p>", ["so x=1 holds."]),
        ("<object><p>no</p></object><p>a</p><script>no", ["a"]),
    ],
)
def test_drawings_and_formulas_cut_nothing_off(page, texts):
    assert [b.text for b in page_blocks(page)] == texts


def test_main_text_leaves_out_the_surroundings(spark):
    # Made-up pages in several layouts.
    page = (
        "<body><header><h1>Site</h1></header><div class='cookie-notice'><p>We use cookies</p></div>"
        "<div class=content><h1>Title</h1><p>First  part &amp; more</p><div class=ad>Buy now</div><p>Second.</p></div>"
        "<section class='comments'><p>Nice!</p></section><aside><ul><li><a href=/>Other</a></li></ul></aside></body>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(pages).alias("text")).collect()}
    assert got == {1: "Title First part & more Second.", 2: "", 3: "", 4: "Title First part & more Second."}


def test_main_text_survives_deep_and_long_pages(spark):
    """Elements that say nothing change no text, however many; long pages are read whole."""
    around = {"plain": "<div>", "container": "<div class='container'>", "mixed": "<div id=app><section class='q-x wide'>"}
    long = " ".join(f"word{n}" for n in range(40_000))
    body = (
        "<nav><ul><li><a href=/>Home</a></li></ul></nav>{0}<article><h1>Title</h1>{0}<p>First part.</p>{1}<p>Second part.</p>"
        "</article>{1}<footer>Made up 2020</footer>"
    )
    rows = [("none", "<body>" + body.format("", "") + "</body>"), ("long", f"<article><p>{long}</p><p>end</p></article>")]
    for name, start in around.items():
        end = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", start)))
        rows += [(f"{name} {n}", "<body>" + start * n + body.format(start * 2, end * 2) + end * n + "</body>") for n in (8, 20, 200)]
    pages = spark.createDataFrame(rows, "page_id string, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(pages).alias("text")).collect()}
    assert got.pop("long") == long + " end"
    assert set(got.values()) == {"Title First part. Second part."}
    nothing = pages.limit(0)
    assert nothing.select(main_text(nothing)).count() == 0


def test_labeller_learns_its_gradient():
    labeller = BlockLabeller()
    blocks = page_blocks("<nav><a>a</a></nav><article><p>b c</p><p>d</p></article>")
    sizes, labels = np.array([len(blocks)]), np.array([0, 1, 1], np.float32)

    def loss() -> float:
        chance = labeller._forward(blocks, sizes)["chance"]
        return -np.log(np.where(labels == 1, chance, 1 - chance)).mean()

    found = labeller._gradients(blocks, sizes, labels)
    for name in ("down", "up", "out"):
        at = np.unravel_index(np.argmax(np.abs(found[name])), found[name].shape)
        keep, step = labeller.weights[name][at], 1e-2
        values = []
        for sign in (1, -1):
            labeller.weights[name][at] = keep + sign * step
            values.append(loss())
        labeller.weights[name][at] = keep
        assert found[name][at] == pytest.approx((values[0] - values[1]) / (2 * step), rel=0.05)
