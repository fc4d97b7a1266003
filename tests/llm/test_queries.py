"""Every corpus job over stored tables, against a plain computation.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from anchorline.llm import packing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(n))


PASSAGE, ITEM = prose(1, 60), prose(2, 30)
TEXTS = [prose(i, 70 + i) for i in range(10, 40)]
TEXTS += [TEXTS[0], TEXTS[1] + " end", f"{prose(50, 20)} {PASSAGE}", f"{PASSAGE} {prose(51, 90)}", f"{prose(52, 40)} {ITEM.upper()}"]
TEXTS += [None, "", " \t", "12 !", "one", "Ünï 😀 a.b@c.de at 10.0.0.1, 4111 1111 1111 1111 +1 (555) 010-9999 and 300.1.1.1"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, ITEM), (8, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, None if i == 7 else rng.normal(size=8).tolist()) for i in range(200)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_mixed_sources(spark, root):
    got = by_id(queries.mixed_sources(spark, root))
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    source = [None if i % 7 == 0 else f"s{i % 3}" for i in range(len(TEXTS))]
    totals = {s: sum(n for n, x in zip(sizes, source) if x == s) for s in ("s0", "s1", "s2", None)}
    weights, targets, left = dict(zip(totals, (3, 1, 2, 3))), {}, 1.5 * sum(sizes)
    while True:
        share = {s: left * weights[s] / sum(w for x, w in weights.items() if x not in targets) for s in weights if s not in targets}
        full = [s for s in share if share[s] > 2 * totals[s]]
        if not full:
            break
        targets |= {s: 2 * totals[s] for s in full}
        left -= sum(2 * totals[s] for s in full)
    targets |= share
    assert len(got) == len(TEXTS)
    for i, r in got.items():
        assert (r.size, r.source_size) == (sizes[i], totals[source[i]]) and r.target == pytest.approx(targets[source[i]])
        assert r.taken in (0, r.size, 2 * r.size)
    for s in totals:
        assert abs(sum(r.taken for i, r in got.items() if source[i] == s) - targets[s]) <= 2 * max(sizes)


def test_personal_data(spark, root):
    got = by_id(queries.personal_data(spark, root))
    text, last = TEXTS[-1], got[len(TEXTS) - 1]
    want = [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    spans = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in want)
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 1, 1) and last.spans == spans
    assert last.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert all(r.spans == "" and r.base_sha256 == empty for i, r in got.items() if i != len(TEXTS) - 1) and len(got) == len(TEXTS)


def test_repeated_passages(spark, root):
    got, seen = by_id(queries.repeated_passages(spark, root)), {}
    for doc, text in enumerate(TEXTS):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), doc) < doc:
                gone.update(range(k, k + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_near_copy_groups(spark, root):
    got, prints = by_id(queries.near_copy_groups(spark, root)), []
    for text in TEXTS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert group[30] == 0


def test_document_shards(spark, root):
    got = by_id(queries.document_shards(spark, root))
    data = [(t or "").encode() for t in TEXTS]
    assert {i: (r.size, r.text_crc32, r.law, r.grown_shard) for i, r in got.items()} == {
        i: (len(d) + 1, zlib.crc32(d), "rows", None) for i, d in enumerate(data)
    }
    slots = [sorted(r.slot for r in got.values() if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_vector_neighbours(spark, root):
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.embedding}
    got = [tuple(r)[:4] for r in queries.vector_neighbours(spark, root).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 200, 20):
        scores = sorted((-float(v @ vectors[q]), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, pytest.approx(-s)) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert got == want


def test_document_languages_and_quality(spark, root):
    got = by_id(queries.document_languages(spark, root))
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    lettered = {i for i, t in enumerate(TEXTS) if t and any(c.isalpha() for c in t)}
    assert {i for i, r in got.items() if r.lang_pred == "en"} == lettered and {r.lang_pred for r in got.values()} == {"en", "und"}
    drawn = queries.quality_sample(spark, root)
    assert (drawn.count(), drawn.where("selected").count()) == (len(TEXTS), round(len(TEXTS) / 2))


def unpacked(rows) -> dict[int, list[str]]:
    """Texts restored from packed rows, by document."""
    tokenizer = packing.Tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    texts: dict[int, list[str]] = {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.piece_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert start == 0
            texts.setdefault(doc, []).append(tokenizer.encoding.decode(ids[a:b].tolist()))
    return texts


def test_packed_tokens_and_leaks(spark, root):
    assert unpacked(queries.packed_tokens(spark, root).collect()) == {i: [t or ""] for i, t in enumerate(TEXTS)}
    assert [(r.doc_id, r.item_id, r.coverage) for r in queries.benchmark_leaks(spark, root).collect()] == [(34, 7, 1.0)]


def test_the_pipeline_keeps_clean_documents_only(spark, root):
    texts = unpacked(corpus_pipeline.run(spark, root).collect())
    near = by_id(queries.near_copy_groups(spark, root))
    clean = {r.component_id for i, r in near.items() if TEXTS[i] and any(c.isalpha() for c in TEXTS[i])} - {34}
    assert texts.keys() <= clean and all(set(t) == {TEXTS[i]} and len(t) <= 2 for i, t in texts.items())
    words = sum(len(t) * len(TEXTS[i].split()) for i, t in texts.items())
    assert words == pytest.approx(1.5 * sum(len(TEXTS[i].split()) for i in clean), rel=0.15)
