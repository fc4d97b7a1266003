"""Corpus operators on small tables, against plain computations.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from anchorline.llm import decontamination, language, mixing, near_copies, packing, personal_data, quality, repeats, sharding
from anchorline.llm.common import text_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, part int, first string, row string"


def words(seed: int, n: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Distinct texts, copies, shared passages, NULLs, blanks, one long text and columns with clashing names."""
    passage = words(1, 60)
    texts = [words(i, 80 + i) for i in range(10, 30)]
    texts += [texts[0], texts[0].replace(" ", "  \n"), f"{words(40, 30)} {passage} {words(41, 9)}", f"{passage} {words(42, 70)}"]
    texts += [None, "", " \t\n", "one", "one two", words(50, 40_000), "a " * 300, "b a " + "a " * 200, "Ünï 😀 çode"]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_window_by_window_search(documents, nothing):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(documents).collect()}
    seen: dict = {}
    for doc, text in sorted((r["doc_id"], r["text"]) for r in documents.collect()):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), doc) < doc:
                gone.update(range(k, k + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert got[doc] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()), doc
    assert sum(r[1] for r in got.values()) > 0
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_copy_groups_match_all_pairs(spark, documents, nothing):
    rows = near_copies.near_copy_groups(documents).collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    prints = {}
    for doc, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {d: f"{p:016x}" for d, p in prints.items()}
    assert near_copies.keep_one_per_group(documents).count() == len({r["component_id"] for r in rows})
    assert near_copies.near_copy_groups(nothing).count() == 0


@pytest.mark.parametrize("pair_limit", [1, 4, 10_000])
def test_fingerprint_links_find_every_close_pair(spark, pair_limit):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(60)} | {rng.getrandbits(64) for _ in range(40)}
    signed = [near_copies._signed(v) for v in values]
    links = near_copies.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), pair_limit).collect()
    together: dict = {}
    for r in links:
        together.setdefault(r["link"], set()).add(r["user_id"])
    found = {(a, b) for group in together.values() for a in group for b in group if a < b}
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert found == close and close


def test_texts_without_an_id_of_their_own_are_kept(spark):
    texts = [words(i, 60) for i in range(70, 75)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[3]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_copies.keep_one_per_group(docs)
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(zip(texts, [None, None, 5, 5, None]))
    benchmark = spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id bigint, text string")
    clean = decontamination.remove_contaminated(docs, benchmark).collect()
    assert sorted(r["text"] for r in clean) == sorted([texts[1], texts[3], texts[3], texts[4]])


def test_leaks_are_found_in_any_order_and_case(spark, nothing):
    item = words(60, 40)
    parts = item.split()
    turned = " ".join(parts[20:] + ["between"] + parts[:20]).upper()
    half = " ".join(parts[:20])
    texts = [f"{words(61, 50)} {item}. {words(62, 9)}", turned, half, None, "", item, words(63, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, words(64, 30))], "item_id bigint, text string")
    rows = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 7), (1, 7), (5, 7)}
    assert all(r["coverage"] == 1 for r in rows)
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {2, 3, 4, 6}
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def greedy_tiles(item: list[str], doc: list[str], run: int) -> int:
    """Words covered when the longest free shared run is taken again and again."""
    free_item, free_doc, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < run:
            return covered
        covered += n
        for k in range(n):
            free_item[i + k] = free_doc[j + k] = False


def test_leaks_match_a_tiling_of_every_pair(spark):
    rng = random.Random(12)
    items = [words(i, rng.randrange(3, 40), 60) for i in range(200, 230)] + ["Wie heißt DU?", "Что — такое «ЖИЗНЬ»"]
    texts = ["so: wie HEISST du, wie heißt du", "и что такое жизнь?", "что такое", "don’t panic", "a " * 3_000]
    for i in range(60):
        parts = rng.choice(items).split()
        cut = rng.randrange(len(parts))
        spoilt = [w if rng.random() > 0.04 else "other" for w in parts[cut:] + parts[:cut]]
        texts.append(f"{words(300 + i, rng.randrange(30), 60)} {', '.join(spoilt).upper()}")
    items += ["“Don't panic!”", "a " * 300]
    plain = {t: re.findall(r"[^\W_]+", t.lower()) for t in texts + items}
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            if len(set(plain[item])) == 1:
                share = float(plain[text][:300] == plain[item])
            elif len(set(plain[text])) == 1:
                continue
            else:
                share = greedy_tiles(plain[item], plain[text], min(5, len(plain[item]))) / len(plain[item])
            if share >= 0.8:
                want.add((d, i, share))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"], r["coverage"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == want and {(0, 30), (1, 31), (3, 32), (4, 33)} <= {w[:2] for w in want} and len(want) > 30


def test_tiles_are_longest_first_and_never_overlap():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, doc = (rng.integers(0, 3, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for n in (30, 60))
        tiles = decontamination.tile(item, doc, 5)
        used_item = [i + k for i, _, n in tiles for k in range(n)]
        used_doc = [j + k for _, j, n in tiles for k in range(n)]
        assert len(set(used_item)) == len(used_item) and len(set(used_doc)) == len(used_doc)
        assert all(n >= 5 and (item[i : i + n] == doc[j : j + n]).all() for i, j, n in tiles)


def test_mix_reaches_its_targets(spark, nothing):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(40)) for i in range(3_000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    mix = mixing.mix_sources(sized).toPandas()
    assert sorted(mix["doc_id"]) == list(range(3_000)) and (mix["taken"] <= 2 * mix["size"]).all()
    totals = mix.fillna({"source": "-"}).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((totals["taken"] - totals["target"]).abs() <= 80).all()
    assert totals["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (totals["target"] <= 2 * totals["source_size"] + 1e-6).all()
    again = mixing.mix_sources(sized.repartition(5)).toPandas()
    assert dict(zip(mix["doc_id"], mix["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_shards_are_even_and_complete(documents, nothing):
    rows = sharding.shuffle_into_shards(documents.unionByName(documents), 5, block_rows=3).toPandas()
    assert sorted(rows["doc_id"]) == sorted([r["doc_id"] for r in documents.collect()] * 2)
    counts = rows.groupby("shard")["slot"].apply(sorted)
    assert all(slots == list(range(len(slots))) for slots in counts) and counts.str.len().max() - counts.str.len().min() <= 1
    assert list(rows["first"].unique()) == ["x"]
    assert sharding.shuffle_into_shards(nothing, 5).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(2)
    for good, bad, draws in ((30, 70, 20), (10**10, 3 * 10**10, 10**5)):
        total = good + bad
        x = np.array([sharding.hypergeometric(rng, good, bad, draws) for _ in range(4_000)])
        deviation = (draws * good / total * bad / total * (total - draws) / (total - 1)) ** 0.5
        assert abs(x.mean() - draws * good / total) < 5 * deviation / 4_000**0.5
        assert x.std() == pytest.approx(deviation, rel=0.06)


def test_packed_tokens_restore_every_document(documents, nothing):
    size = 256
    whole = packing.Tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    pieces: dict = {}
    for r in packing.pack_tokens(documents, size, group_tokens=5_000).collect():
        ids, places = np.frombuffer(r["token_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        ends = r["cu_seqlens"]
        assert len(ids) == len(places) == ends[-1] <= size
        for doc, at, a, b in zip(r["doc_ids"], r["piece_starts"], ends[:-1], ends[1:], strict=True):
            pieces.setdefault(doc, []).append((at, ids[a:b].tolist()))
            assert places[a:b].tolist() == list(range(b - a))
    for r in documents.collect():
        ids = [t for _, part in sorted(pieces.pop(r["doc_id"])) for t in part]
        assert ids == whole.encoding.encode_ordinary(r["text"] or "")
    assert not pieces and packing.pack_tokens(nothing).count() == 0


def test_very_long_blanks_and_empty_texts_are_packed(spark):
    tokenizer = packing.Tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    for text in ("ab" + " " * 150_000 + "cd", "\n\t " * 40_000 + "\n.", "x" + "\xa0" * 100_000, " " * 100_000 + "'s"):
        assert tokenizer.encode(text).tolist() == tokenizer.encoding.encode_ordinary(text)
    text = "a" + " " * 10_000_000 + "b"
    assert tokenizer.encoding.decode(tokenizer.encode(text).tolist()) == text
    empty = spark.createDataFrame([(i, None) for i in range(3_000)], "doc_id bigint, text string").coalesce(1)
    assert packing.pack_tokens(empty, group_tokens=16_000).count() == 3


def test_best_fit_takes_the_tightest_row():
    rows = packing.best_fit_decreasing([6, 5, 4, 4, 1], 10)
    assert sorted(sorted([6, 5, 4, 4, 1][i] for i in row) for row in rows) == [[1, 4, 5], [4, 6]]


def test_personal_data_by_format_and_by_context(spark, nothing):
    # Invented addresses and numbers.
    seeds = [f"please call me at +1 555 010 {i:04d} today" for i in range(6)]
    texts = seeds + ["please call me at 0043-99x today", "version 3.5-alpha2 is out", None, "", "9" * 30_000, "a" * 50_000 + "@",
                     "😀 a.b@c.de,x@y.zz_q@r.st 300.1.1.1 10.0.0.255 4111 1111-1111 1111 4111111111111112"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(texts)
    assert [(s["start"], s["end"], s["told"]) for s in found[6]["found"]] == [(18, 26, "phone")]
    assert not found[7]["found"]
    last, text = found[12], texts[12]
    for kind, want in {"email": ["a.b@c.de", "x@y.zz", "_q@r.st"], "ip": ["10.0.0.255"], "phone": []}.items():
        assert [text[s["start"] : s["end"]] for s in last[kind]] == want
    assert personal_data.find_personal_data(nothing).count() == 0


def test_short_cues_and_learnt_strings_reveal_further_identifiers(spark):
    """All numbers and ids are made up for the test."""
    texts = [f"{words(i, 2)} phone: +1 555 010 {i:04d}" for i in range(9)]
    ids = [f"00{i}3-99x" for i in range(4)]
    texts += [f"{words(20 + i, 2)} phone: {x}" for i, x in enumerate(ids)]
    texts += [f"{words(30 + i, 2)} reach me: {x}" for i, x in enumerate([*ids, "7781-22y"])]
    texts += [f"{words(40 + i, 2)} part no: 55{i}1-77z" for i in range(5)]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r["doc_id"]: [(texts[r["doc_id"]][s["start"] : s["end"]], s["told"]) for s in r["found"]] for r in rows}
    assert [found[i] for i in range(9, 18)] == [[(x, "phone")] for x in [*ids, *ids, "7781-22y"]]
    assert not any(found[i] for i in [*range(9), *range(18, 23)])


def test_languages_are_told_on_unseen_texts(spark, nothing):
    sounds = {"en": "th ing wh ough", "de": "sch ung keit pf", "fr": "eau oi que ez", "es": "ción ll ñ rr"}

    def text(lang: str, seed: int) -> str:
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices([*sounds[lang].split(), "a", "en", "o"], k=3)) for _ in range(30))

    labelled = spark.createDataFrame([(text(x, i), x) for x in sounds for i in range(40)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.train(labelled)
    rows = [(text(x, i), x, 0.5) for x in sounds for i in range(100, 120)] + [(None, "und", None), ("12 !", "und", None)]
    told = language.identify(spark.createDataFrame(rows, "text string, want string, score double"), model).collect()
    assert sum(r["lang_pred"] == r["want"] for r in told) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in told) and [r["lang_pred"] for r in told[-2:]] == ["und", "und"]
    assert {r["lang_pred"] for r in language.identify(labelled, language.train(nothing)).collect()} == {"und"}


def test_resampling_prefers_target_like_documents(spark, documents, nothing):
    rows = [(i, words(i, 60, 80) if i % 2 else words(i, 60, 80).replace("w", "v")) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    targets = docs.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id")
    drawn = {r["doc_id"] for r in quality.resample(docs, targets, 0.5).where("selected").collect()}
    assert len(drawn) == 201 and sum(d % 2 for d in drawn) >= 195
    assert quality.resample(docs, targets.limit(0), 0.25).where("selected").count() == round(402 * 0.25)
    assert quality.resample(nothing, targets, 0.5).count() == 0


def test_places_of_many_matches(spark):
    """Addresses are invented."""
    text = "".join(f"é {i} a{i}@b.cd," for i in range(1_500))
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    want = [(m.start(), m.end(), m.group()) for m in re.finditer(r"a\d+@b\.cd", text)]
    assert [(s["start"], s["end"], s["value"]) for s in rows[0]["email"]] == want


def test_a_language_of_one_repeated_text_is_learnt(spark):
    rows = [("der die das und nicht", "de")] * 20_000 + [(words(i, 9), "xx") for i in range(50)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_rows=40)
    asked = spark.createDataFrame([("der die das und nicht",)], "text string")
    assert [r["lang_pred"] for r in language.identify(asked, model).collect()] == ["de"]


def test_rows_without_an_id_of_their_own_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, words(i, 30)) for i in range(300)], "doc_id bigint, text string")
    drawn = quality.resample(docs, docs.limit(0), 0.5)
    assert drawn.where("selected").count() == 150 and drawn.select("log_weight").distinct().count() == 1


def test_mixes_agree_when_rows_share_an_id(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.choice("abc"), rng.randrange(90)) for _ in range(2_000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size int")

    def mix(df):
        return sorted(tuple(r) for r in mixing.mix_sources(df).select("doc_id", "source", "size", "taken").collect())

    assert mix(sized) == mix(sized.orderBy("size").repartition(7))


def test_wide_strings_are_read_like_others():
    texts = ["one", None, "two words", "é"]
    blocks = [[(i, d.tobytes(), o.tolist()) for i, d, o in text_blocks(pa.array(texts, t))] for t in (pa.string(), pa.large_string())]
    assert blocks[0] == blocks[1]
