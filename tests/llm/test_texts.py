"""Token counts, packing, SimHash, quality, mixing, sharding and URL rules on made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm import mixing, packing, quality, sharding, simhash, token_counts, url_rules
from plantline.llm.tables import Scratch
from plantline.llm.words import load_tokenizer, tokenizer_path

# Invented texts with odd characters, a special token's text and no white space at all.
TEXTS = [
    None, "", "  \n\t ", "word", "Don't stop: we'll see 12ab!! ",
    "a<|endoftext|>b <|startoftext|>", "x\x1cy z d", "á ́b İx ŉ",
    "ΑΣ ΑΣ. 日本語 \U0001f600", "longword" * 900,
    "many words in a long text " * 900, "word",
]
SCHEMA = "id bigint, text string, source string, lang string, size_ int, token string"


def _docs(spark, texts=TEXTS):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(text):
    return load_tokenizer(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(spark):
    got = token_counts.token_counts(_docs(spark), tokenizer_path(), budget=5).collect()
    for row in got:
        text = TEXTS[row["id"]] or ""
        assert row["n_tokens"] == len(_ids(text)) and row["n_bytes"] == len(text.encode())
        assert len(_ids(text[: row["n_fitting"]])) <= 5
    assert len(got) == len(TEXTS)


@pytest.mark.parametrize("text", [t for t in TEXTS if t and len(t) < 100])
def test_counts_at_every_prefix(text):
    counts = token_counts.counter(tokenizer_path()).prefix_counts(text)
    assert counts.tolist() == [len(_ids(text[:n])) for n in range(len(text) + 1)]


def test_packing_keeps_every_token_once(spark):
    got = packing.pack_sequences(_docs(spark), tokenizer_path(), 64, open_sequences=3).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        parts = [ids for _, _, ids in sorted(pieces[i])]
        assert sum(parts, []) == [*_ids(text), packing.END_TOKEN]
        assert all(len(p) == 64 for p in parts[:-1])
    for spans in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(spans))])
        assert [at for at, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= 64


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = packing.OpenSequences(10, 2)
    # The third piece fits neither open sequence; the one with 9 tokens is closed.
    assert [bins.place(n) for n in (9, 8, 5, 1, 2)] == [(0, 0), (1, 0), (2, 0), (1, 8), (2, 5)]


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    counts = [0] * 64
    for s in shingles:
        value = simhash.xxhash.xxh64_intdigest(s.encode(), 42)
        for k in range(64):
            counts[k] += value >> k & 1
    return sum(1 << k for k in range(64) if 2 * counts[k] > len(shingles))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{n}" for n in rng.integers(0, 500, 300)]
    near = []
    for n in range(150):
        words = base.copy()
        words[int(rng.integers(300))] = f"new{n}"
        near.append(" ".join(words))
    texts = TEXTS + near + [" ".join(f"v{x}" for x in rng.integers(0, 9, 8)) for _ in range(80)]
    got = {r["id"]: r for r in simhash.simhash_groups(_docs(spark, texts)).collect()}
    prints = np.array([_plain_fingerprint(t) for t in texts], "uint64")
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    part = np.arange(len(texts))
    while (part != (low := np.where(close, part, len(part)).min(axis=1))).any():
        part = low
    assert [got[i]["component_id"] for i in range(len(texts))] == part.tolist()
    assert [got[i]["print"] & (1 << 64) - 1 for i in range(len(texts))] == prints.tolist()
    assert len(set(part.tolist())) < len(texts) - 100


def test_links_in_a_large_bucket():
    rng = np.random.default_rng(4)
    prints = np.unique(rng.integers(0, 1 << 11, 900).astype("uint64") << np.uint64(40))
    prints = np.append(prints, rng.integers(1 << 60, 1 << 61, 200).astype("uint64"))
    links = simhash.close_links(prints, np.zeros(len(prints), int), 1)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 1

    def parts(linked):
        part = np.arange(len(prints))
        while (part != (low := np.minimum(part, np.where(linked, part, 9999).min(axis=1)))).any():
            part = low
        return part.tolist()

    found = np.zeros_like(close)
    found[links[:, 0], links[:, 1]] = found[links[:, 1], links[:, 0]] = True
    assert parts(found) == parts(close) and len(links) < len(prints)


def test_quality_learns_from_labels(spark):
    rng = np.random.default_rng(5)
    texts = []
    for n in range(240):
        words = [f"{'ab' * int(k)}{n}" for k in rng.integers(1, 9, 30)]
        texts.append(" ".join(f"{w.upper()}!!" for w in words) if n % 3 == 0 else " ".join(words))
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(160)] + [(161, None), (None, 1)], "id bigint, label int"
    )
    weights = quality.fit_quality(docs, labels)
    scored = docs.select("id", quality.quality_score(weights, F.col("text")).alias("score"))
    scores = {r["id"]: r["score"] for r in scored.collect()}
    held_out = range(160, 240)
    assert np.mean([(scores[n] >= 0.5) == (n % 3 > 0) for n in held_out]) > 0.95
    assert scores[240] == scores[241] and 0 <= scores[240] <= 1
    assert set(quality.fit_quality(docs, labels.limit(0)).tolist()) == {0.0}


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(6)
    names = ["a"] * 300 + ["b"] * 60 + ["c"] * 20 + [None] * 9
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 900))), s) for i, s in enumerate(names)]
    docs = spark.createDataFrame([*rows, (999, None, "empty")], "id bigint, text string, source string")
    got = mixing.mix_sources(docs, [5.0, 2.0, 1.0], shard_words=20_000).collect()
    again = mixing.mix_sources(docs.repartition(3), [5.0, 2.0, 1.0], shard_words=20_000).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert len(got) == 390 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] + 64 for s in target)
    assert all(target[s] <= 2 * size[s] for s in target)
    assert mixing.mix_sources(docs.limit(0), [1.0]).collect() == []


def test_small_sources_come_near_their_targets(spark):
    # Invented texts: 60 sources of 10 to 69 words beside a large one.
    rows = [(n, "w " * (10 + n), f"s{n:02}") for n in range(60)]
    rows += [(100 + n, "w " * 500, "large") for n in range(40)]
    docs = spark.createDataFrame(rows, "id bigint, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(target) == 61
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in target)


def test_seats_go_to_the_highest_quotients(spark):
    votes = [53.2, 24.1, 0.4, 0.6, 22.7, 0.5, 0.5]
    rows = [("s", i, v) for i, v in enumerate(votes)]
    parties = spark.createDataFrame(rows, "source string, shard int, votes double")
    got = {r["shard"]: r["quota"] for r in mixing.apportion(parties).collect()}
    claims = sorted((-v / (2 * n + 1), i, n) for i, v in enumerate(votes) for n in range(200))
    want = Counter(i for _, i, _ in claims[: round(sum(votes))])
    assert got == {i: want[i] for i in range(len(votes))}


def test_first_words_keep_white_space(spark):
    df = spark.createDataFrame([(" one\n two  three ", n) for n in range(5)], "t string, n int")
    got = [r[0] for r in df.select(mixing.first_words(F.col("t"), F.col("n"))).collect()]
    assert got == ["", " one", " one\n two", " one\n two  three", " one\n two  three "]


def test_shards_are_even_and_keep_copies_together(spark):
    rng = np.random.default_rng(7)
    texts = ["t" * int(n) + str(i) for i, n in enumerate(rng.integers(1, 400, 1500))]
    texts += ["copy " * 20] * 30 + ["hot " * 50] * 1200 + [None, ""]
    got = sharding.shard_documents(_docs(spark, texts), 6).collect()
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        text = texts[r["id"]] or ""
        assert r["size"] == len(text.encode()) + 8 and r["text_crc32"] == zlib.crc32(text.encode())
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards[text].add(r["shard"])
    mean = sum(sizes.values()) / 6
    assert len(sizes) == 6 and all(abs(s - mean) < 0.03 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, s in shards.items() if len(s) > 1} == {"hot " * 50}
    assert sharding.shard_documents(_docs(spark, []), 6).collect() == []


def test_shards_tell_sources_with_one_beginning_apart(spark):
    # Invented texts of one length, half from each source.
    names = ["common_crawl_a", "common_crawl_b"]
    rows = [(i, f"{i:0200d}", names[i % 2], "en", 1, "x") for i in range(1000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 4).collect()
    held = Counter((r["shard"], r["id"] % 2) for r in got)
    # The first split falls between the sources, give or take the grain of a median.
    mixed = sum(min(held[s, 0], held[s, 1]) for s in range(4))
    assert len(got) == 1000 and mixed <= 10


def test_url_verdicts(spark):
    rules = spark.createDataFrame(
        [
            ("net", "/", "block"), ("example.net", "/en/", "allow"), ("ads.example.com", None, "block"),
            ("example.org", "/a.b", "block"), (None, "/x", "block"),
        ],
        "host string, path string, verdict string",
    )
    cases = {
        "http://a.Example.NET/en/1": ("example.net/en/", "allow"),
        "http://example.net/fr/1?x=/en/": ("net/", "block"),
        "http://planet/": (None, "allow"),
        "http://xads.example.com/": (None, "allow"),
        "http://ads.example.com": ("ads.example.com", "block"),
        "http://example.org/a.bc": ("example.org/a.b", "block"),
        "http://example.org/aXb": (None, "allow"),
        "no scheme net/": (None, "allow"),
        "http://planet.io/a.net\n/b": (None, "allow"),
        "http://planet.io/a.net//b": (None, "allow"),
        "http://ads.example.com\nx/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate([*cases, None])]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "id bigint, url string, rule string"), rules)
    assert {(rows[r["id"]][1], r["rule"], r["verdict"]) for r in got.collect()} == {
        (u, *v) for u, v in cases.items()
    }
    assert got.count() == len(rows)


def _plain_verdict(url, rules):
    """Every rule tried on the URL, without patterns or tokens."""
    rest = url.split("://", 1)[1] if "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    fits = [
        (-len(h + p), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return min(fits)[1:] if fits else (None, "allow")


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_url_verdicts_equal_trying_every_rule(spark, broadcast):
    rng = np.random.default_rng(8)

    def some(words, n, by):
        return by.join(rng.choice(words, n).tolist())

    hosts = [some(["a", "b1", "shop", "net"], int(n), ".") for n in rng.integers(1, 4, 60)]
    paths = ["/" + some(["x", "en", "e", "a.b", ""], int(n), "/") for n in rng.integers(0, 4, 60)]
    rules = sorted({(h, p, "block" if len(h + p) % 2 else "allow") for h, p in zip(hosts, paths)})
    urls = [
        f"http://{some(['a', 'b1', 'shop', 'net', 'www'], 3, '.')}/{some(['x', 'en', 'ex', 'a.b', ''], 3, '/')}"
        for _ in range(400)
    ]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = url_rules.judge_urls(
            spark.createDataFrame(list(enumerate(urls)), "id bigint, url string"),
            spark.createDataFrame(rules, "host string, path string, verdict string"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    found = {r["id"]: (r["rule"], r["verdict"]) for r in got}
    assert found == {n: _plain_verdict(url, rules) for n, url in enumerate(urls)}
    assert len({rule for rule, _ in found.values()}) > 10


def test_long_buckets_are_cut_without_losing_links(spark):
    rng = np.random.default_rng(5)
    # Chains of one-bit steps in one bucket, apart from each other and from scattered rows.
    values = {int(v) for v in rng.integers(0, 1 << 20, 400)}
    for start in rng.integers(1 << 40, 1 << 44, 5).tolist():
        for bit in rng.permutation(40)[:30].tolist():
            start ^= 1 << bit
            values.add(start)
    prints = np.array(sorted(values), "uint64")
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(prints)], "id bigint, print bigint")
    parts = {}
    for slice_rows in (20, 10_000):
        near = simhash.near_fingerprints(rows, 2, Scratch(spark, "test-slices"), slice_rows)
        parts[slice_rows] = {r["id"]: r["component"] for r in near.collect()}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    part = np.arange(len(prints))
    while (part != (low := np.where(close, part, len(part)).min(axis=1))).any():
        part = low
    linked = close.sum(axis=1) > 1
    want = {i: int(part[i]) for i in np.flatnonzero(linked).tolist()}
    assert parts[20] == parts[10_000] == want
