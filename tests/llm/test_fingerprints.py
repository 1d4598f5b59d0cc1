"""Fingerprints against a plain Order MinHash, and their likeness against the edit distance."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from intstats.llm import fingerprints as fp

PLACES = (1 << fp.PLACE_BITS) - 1


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def hash_of(*values) -> int:
    """Spark's xxhash64 of strings, longs and (as one-element tuples) ints; None changes nothing."""
    seed = 42
    for v in values:
        if v is not None:
            data = v.encode() if isinstance(v, str) else v[0].to_bytes(4, "little") if isinstance(v, tuple) else v.to_bytes(8, "little", signed=True)
            seed = xxhash.xxh64_intdigest(data, seed=seed)
    return signed(seed)


def plain_fingerprint(text: str | None) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "") or [""]
    seen, elements = {}, []
    for place, (word, following) in enumerate(zip(words, [*words[1:], None], strict=True)):
        pair = hash_of(word, following) >> fp.PLACE_BITS
        n = seen[pair] = seen.get(pair, -1) + 1
        numbered = hash_of(pair, (n,)) >> fp.PLACE_BITS if n else pair
        elements.append((numbered << fp.PLACE_BITS | place, place))
    picks = []
    for i in range(fp.PICKS):
        point = i * (1 << 64) // fp.PICKS - (1 << 63)
        picks.append(min(elements, key=lambda x: (x[0] - point) % (1 << 64)))
    parts = []
    for i, x in enumerate(picks):
        first, second = sorted([x, picks[(i + fp.APART) % fp.PICKS]], key=lambda x: x[1])
        parts.append(f"{hash_of(first[0] >> fp.PLACE_BITS, second[0] >> fp.PLACE_BITS) & 0xFFFF:04x}")
    return "".join(parts)


def prose(r: random.Random, count: int) -> str:
    """Made-up words with many repeated pairs."""
    return " ".join(r.choice(["of", "the", "et", "réa", "x" * r.randint(1, 9), "中文"]) for _ in range(count))


def test_fingerprints_match_plain_order_minhash(spark):
    r = random.Random(2)
    texts = [None, "", " \n", "one", " one ", "a b", "b a", "a b " * 300, "x" * 50_000, "A\x85b\tc"] + [prose(r, n) for n in (3, 10, 100, 1000, 1000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[5]])], "doc_id int, text string").repartition(3)
    got = docs.select("text", fp.fingerprint("text").alias("f")).collect()
    assert len(got) == len(texts) + 1
    assert all(len(x.f) == fp.PICKS * fp.DIGITS and x.f == plain_fingerprint(x.text) for x in got)
    assert docs.where("false").select(fp.fingerprint("text")).count() == 0


def test_likeness_falls_with_edits_and_with_moves(spark):
    r = random.Random(4)
    words = [f"w{r.randrange(10**6)}" for _ in range(2000)]
    edited = lambda share: [w if r.random() >= share else "edited" for w in words]
    versions = [words, edited(0.01), edited(0.1), edited(0.5), words[1000:] + words[:1000], [f"v{w}" for w in words], None]
    rows = [(i, v and " ".join(v)) for i, v in enumerate(versions)]
    df = spark.createDataFrame(rows, "i int, t string").select("i", F.when(F.col("i") < 6, fp.fingerprint("t")).alias("f"))
    base = df.where("i = 0").select(F.col("f").alias("base"))
    same, little, some, much, moved, other, none = (x.l for x in df.join(F.broadcast(base)).select("i", fp.likeness("f", "base").alias("l")).orderBy("i").collect())
    assert same == 1 and none is None
    assert same > little > some > much >= other and other < 0.05
    assert 0.2 < moved < 0.9  # the same words, half of all pairs in another order
