"""The corpus operators against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from iterlytics.llm import archive, contamination, encoding, lines, near_duplicates, packing, preference, repetition, sharding, spans, toxicity

SCHEMA = "doc_id long, text string, shard string, dropped_lines int"
LINE = "This long line stands in very many of the documents"


def words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: null, empty, blank, repeated, near copies, shared lines and one very long text."""
    base = words(120, 1)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, base), (5, base), (6, base.replace("w1", "W1")), (7, base + " more")]
    rows += [(10 + i, f"{words(60, 10 + i)}\n  {LINE.upper() if i % 2 else LINE} \n{words(5, 90 + i)}") for i in range(7)]
    rows += [(30, words(30_000, 3)), (31, words(40, 5) + " é ñ " + base[:300]), (32, "a b c d " * 60), (4, base), (None, base)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repetition_counts(docs, none, texts):
    got = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    for i, t in texts:
        w = split(t)
        counts = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {j for k in range(len(w) - 2) if counts[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(inside))
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(inside) > len(w))
    assert got[4]["kept"] and not got[32]["kept"]
    assert repetition.repetition_report(none).count() == 0
    assert repetition.keep_by_repetition(docs).columns == docs.columns


def test_longest_repeat_is_exact():
    rules = repetition.Rules()
    text = "x " + words(30, 1) + " y " + words(30, 1) + " z"
    assert repetition._measured(pa.array([text, None]), rules)["longest_repeat"].tolist() == [30, 0]


@pytest.mark.parametrize("passages, length, fails", [(4, 8, "covered"), (1, 24, "longest"), (1, 16, None)])
def test_each_limit_on_long_repeats_rejects_alone(passages, length, fails):
    """Made-up texts of 200 words that pass the basic rules; some passages stand twice."""
    rules, n = repetition.Rules(), 200
    twice = [[f"p{k}-{i}" for i in range(length)] for k in range(passages)]
    rest = [f"r{i}" for i in range(n - 2 * passages * length)]
    text = " ".join(x for k, p in enumerate(twice * 2) for x in [*p, rest.pop()]) + " " + " ".join(rest)
    got = {k: v[0] for k, v in repetition._measured(pa.array([text]), rules).items()}
    assert got["n_words"] == n and not got["base_failed"]
    assert (got["n_covered"] > rules.max_covered * n) == (fails == "covered")
    assert (got["longest_repeat"] > rules.max_longest * n) == (fails == "longest")
    assert got["kept"] == (fails is None)


def test_spans_match_plain_search(docs, none, texts):
    first, expected = {}, {}
    for i, t in sorted({x for x in texts if x[0] is not None}, key=lambda x: x[0]):
        w, hit = split(t), set()
        for k in range(len(w) - 19):
            if first.setdefault(tuple(w[k : k + 20]), (i, k)) != (i, k):
                hit.update(range(k, k + 20))
        expected[i] = (len(w), len(hit), b" ".join(x for k, x in enumerate(w) if k not in hit).decode())
    got = {r["doc_id"]: tuple(r)[1:] for r in spans.cut_repeats(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == expected
    assert spans.cut_repeats(none).count() == 0


def test_line_index_is_reversible(spark, docs, none, workdir):
    index = lines.LineIndex(spark, workdir)
    index.insert(docs)
    kept = index.drop_repeated(docs)
    assert kept.columns == docs.columns
    held = {r["doc_id"] for r in kept.collect() if LINE.lower() in (r["text"] or "").lower()}
    assert held == {16}
    index.insert(none)
    index.delete(docs.where("doc_id in (14, 15, 16)"))
    rest = docs.where("doc_id is null or doc_id not in (14, 15, 16)")
    assert sorted(map(str, index.drop_repeated(rest).collect())) == sorted(map(str, rest.collect()))


def test_cuckoo_filter_forgets_only_deleted_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000)
    cuckoo = lines.CuckooFilter.of(keys)
    assert cuckoo.contains(keys).all()
    cuckoo.delete(keys[:2000])
    assert cuckoo.contains(keys[2000:]).all()
    assert cuckoo.contains(keys[:2000]).mean() < 0.01


def test_contamination_matches_plain_search(spark, docs, none, texts):
    items = [(1, words(120, 1)[50:200]), (2, "one"), (3, None), (4, ""), (5, "C, d! A b"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = collections.defaultdict(set)
    for i, t in items:
        w = find(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in contamination.contamination_report(docs, benchmark).collect()}
    for i, t in texts:
        w, hit, found = find(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert got[i] == (len(w), len(hit), sorted(found)), i
    assert contamination.contamination_report(none, benchmark).count() == 0
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_near_duplicates(docs):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i for i, c in got.items() if i != c} == {5, 6, 7}
    assert {got[i] for i in (5, 6, 7)} == {4}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["root"] for r in near_duplicates.components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_shards_are_even_and_whole(spark, docs, none, workdir):
    rows = sharding.write_shards(docs, workdir, shards=4, bucket_bytes=50_000).select("doc_id", "text", "shard", "slot").collect()
    assert sorted(str(r[:2]) for r in rows) == sorted(str(r[:2]) for r in docs.collect())
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.write_shards(none, workdir + "-none").count() == 0


def plain_tokenizer() -> Tokenizer:
    """The same vocabulary in the other library's format."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_round_trip(docs, none, texts):
    vocabulary = encoding.default_vocabulary()
    pieces = packing.place_pieces(packing.cut_documents(docs, vocabulary, capacity=64), capacity=64)
    rows = pieces.where("doc_id <> 4").collect()
    plain = plain_tokenizer()
    for i, t in texts:
        if i not in (None, 4):
            own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
            ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
            assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 2]
    packed = packing.sequences(pieces).collect()
    assert sum(len(r["ids"]) for r in packed) == sum(4 * r["length"] for r in pieces.collect())
    assert max(len(r["ids"]) for r in packed) <= 256
    assert packing.place_pieces(packing.cut_documents(none, vocabulary)).count() == 0


@pytest.mark.parametrize(
    "text",
    ["a  b\n\n c\t\td", "\xa0x　 y \x1c z\x85", "don't  12,5 é  <|endoftext|> \n<|endoftext|><|endof", "   ", "\r\n a\x00b"]
    + ["a" + " " * 1_500_000 + "b \n", "\n" * 1_500_000, "x y" * 50_000 + " " * 100_000 + "\tz"],
    ids=range(8),
)
def test_ids_equal_those_of_the_tokenizers_library(text):
    with open(encoding.default_vocabulary(), "rb") as f:
        assert encoding.encoder(f.read())(text) == plain_tokenizer().encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, workdir):
    rows = [(3, "http://a.example/ x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (9, "u", words(9000, 4)), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_archives(archive.link_copies(pages), workdir, "2026-03-01T00:00:00Z")
    got = {r["page_id"]: r for r in archive.read_archives(spark, workdir).collect()}
    assert len(got) == len(rows)
    assert {i: r["refers_to"] for i, r in got.items()} == {3: 1, 1: None, 2: None, 5: 2, 9: None, None: None}
    for i, _, html in rows:
        assert got[i]["payload_bytes"] == len((html or "").encode())
        assert got[i]["payload"] == (None if i in (3, 5) else (html or "").encode())
    archive.write_archives(archive.link_copies(pages.limit(0)), workdir + "-none", "2026-03-01T00:00:00Z")
    assert archive.read_archives(spark, workdir + "-none").count() == 0


def test_quality_and_toxicity_on_held_out_documents(spark, data_root):
    """Held-out accuracy on the stored labels: every third document is not learnt."""
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r["doc_id"]: r for r in labels.where("doc_id % 3 = 0").collect()}
    learnt = labels.where("doc_id % 3 <> 0")
    good = preference.score_quality(docs, learnt.selectExpr("doc_id", "quality label")).collect()
    assert np.mean([r["predicted"] == truth[r["doc_id"]]["quality"] for r in good if r["doc_id"] in truth]) > 0.95
    toxic = toxicity.score_toxicity(docs, learnt.selectExpr("doc_id", "toxic label")).collect()
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]]["toxic"] for r in toxic if r["doc_id"] in truth]) > 0.85


def test_scores_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    scores = preference.score_quality(docs, labels).collect()
    assert {(r["doc_id"] in (0, 1, 2), round(r["score"], 6)) for r in scores} == {(True, 0.0), (False, 0.7)}
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(6, 5, toxicity.INPUTS)).astype(np.float32), np.array([0, 1, 0, 1, 1, 0])
    net = toxicity.Network(hidden=3)
    net.values = {k: v.astype(np.float64) for k, v in net.values.items()}
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := net.forward(x)[0], 1 - p)))
    for name, grad in net.gradients(x, y).items():
        flat = net.values[name].reshape(-1)
        flat[0] += 1e-3
        up = loss()
        flat[0] -= 2e-3
        slope = (up - loss()) / 2e-3
        flat[0] += 1e-3
        assert abs(slope - grad.reshape(-1)[0]) < 1e-3, name
