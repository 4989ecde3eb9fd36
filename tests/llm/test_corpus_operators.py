"""Corpus operators against brute-force versions on small tables made up here, odd rows included."""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveycat.llm import bpe, chat, exact_dedup, mixing, personal_data, quality, repeated_spans, simhash, token_files, url_lists
from surveycat.llm.queries import word_model
from surveycat.llm.suffix_sort import sort_strings

SCHEMA = "doc_id long, text string, source string, kept string"
LONG = " ".join(f"word{i * i % 97}x{i}" for i in range(400))


@pytest.fixture(scope="module")
def rows():
    """Nulls in every column, repeated rows and ids, empty and long texts, and a column named like a result."""
    return [(1, "a  b", "x", "k"), (2, "a\tb", "y", None), (None, "a b", "x", "k"), (4, None, None, "k"), (5, "", "x", "k"),
            (6, LONG, "x", "k"), (6, LONG, "x", "k"), (7, "start " + LONG[300:900] + " end", "y", "k"), (8, LONG + "!", "y", "k"),
            (9, "Ünïcode Text, don't <|endoftext|> 12 \u0130\u03a3", "z", "k"), (9, "other text of the same id", "z", "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, empty, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(plain(text).encode()).hexdigest()].append(doc_id)
    got = exact_dedup.mark_copies(docs).collect()
    assert Counter(r["text_sha256"] for r in got) == Counter({k: len(v) for k, v in groups.items()})
    for r in got:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r["kept"] for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_token_files(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), word_model(), file_tokens=300)
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [1, 2, 4, 5, 6, 6, 7, 8, 9, 9, None]
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_model())
    texts = defaultdict(list)
    for doc_id, text, *_ in docs.collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        texts[doc_id].append((len(ids), zlib.crc32(ids.tobytes())))
    for r in got:
        assert (r["n_tokens"], r["ids_crc32"]) in texts[r["doc_id"]]
    token_files.write_token_files(empty, str(tmp_path / "e"), word_model())
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_marks_after_words_change_no_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_model())
    rng = np.random.default_rng(2)
    signs = [*"aZé'.,;:!?#*$%&)]|<>- \n5", "'s", "<|endoftext|>", "K", "\u0130", "\u0301", "word", "don't."]
    texts = ["".join(rng.choice(signs, 30)) for _ in range(2000)]
    path = str(tmp_path / "marks")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, word_model())
    for r in token_files.read_token_files(spark, path).collect():
        ids = np.array([*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1], "<u4")
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes()), texts[r["doc_id"]]


def test_tokens_are_addressable():
    ids = np.random.default_rng(3).choice([5, 255, 256, 49407, 70000, 2**31], 3000).astype(np.uint32)
    file = token_files.TokenFile(token_files.pack(1, 2, [7, None], [ids[:1000], ids[1000:]]) + b"\n")
    assert [file.token(i) for i in range(3000)] == ids.tolist()
    assert all((file.tokens(a, b) == ids[a:b]).all() for a, b in ((0, 0), (0, 3000), (511, 513), (777, 2222)))
    assert [(d, s, len(t)) for d, s, t in file.documents()] == [(7, 0, 1000), (None, 1000, 2000)]


def test_bpe_equals_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_model())
    coded = bpe.decode(bpe.encode(docs, word_model()), word_model()).select("text", "ids", "decoded").collect()
    for text, ids, decoded in coded:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_url_lists_follow_time(spark):
    changes = spark.createDataFrame([("spam", "Bad.example", "add", "2025-01-10"), ("spam", "bad.example", "remove", "2025-02-01"),
                                     ("ads", "ok.example/ads/", "add", "2025-01-01"), ("ads", None, "add", "2025-01-01")],
                                    "list string, entry string, action string, at string").withColumn("changed_at", F.to_timestamp("at"))
    asked = [("http://www.bad.example/x", "2025-01-09", []), ("http://www.bad.example/x", "2025-01-10", ["spam"]),
             ("http://BAD.example", "2025-02-01", []), ("https://u@ok.example:8/ads/1?q", "2025-03-01", ["ads"]),
             ("https://ok.example/adserver", "2025-03-01", []), ("https://notbad.example/", "2025-01-11", []), (None, "2025-01-11", []),
             ("no url", "2025-01-11", []), ("http://bad.example/", None, [])]
    pages = spark.createDataFrame(asked, "url string, day string, blocked array<string>").withColumnRenamed("blocked", "want")
    got = url_lists.check_captures(pages.withColumn("fetched_at", F.to_timestamp("day")), changes).collect()
    assert len(got) == len(asked)
    for r in got:
        assert [m["list"] for m in r["listed"]] == r["want"] and r["blocked"] == bool(r["want"]), r


def test_url_lists_keep_the_case_of_paths(spark):
    changes = spark.createDataFrame([("ads", "OK.example/Ads/Top/")], "list string, entry string").selectExpr(
        "*", "'add' AS action", "timestamp'2025-01-01' AS changed_at")
    pages = spark.createDataFrame([("http://ok.Example/Ads/Top/1", True), ("http://ok.example/ads/top/1", False)], "url string, want boolean")
    got = url_lists.check_captures(pages.withColumn("fetched_at", F.to_timestamp(F.lit("2025-02-01"))), changes).collect()
    assert [r["blocked"] for r in got] == [r["want"] for r in got] and len(got) == 2


@pytest.mark.parametrize("most_contexts", [1, 1000])
def test_repeated_strings(docs, rows, most_contexts):
    texts, size = [(t or "").encode() for _, t, *_ in rows], repeated_spans.LENGTH
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        gone = {j for i in range(len(text) - size + 1) if seen[text[i:i + size]] > 1 for j in range(i, i + size)}
        want[doc_id, len(text), bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    got = repeated_spans.remove_repeated(docs, most_contexts=most_contexts).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == want


PERIODIC = ["-" * 3000, "x" + "-" * 199, "y" + "-" * 205 + "z", "ab" * 700 + "end", "start" + "ba" * 150, "-" * 150 + "ab" * 400 + "-" * 400,
            LONG[:100] + "0123456789" * 60 + LONG[100:200], "0123456789" * 30 + "?", "é" * 500, "q" * 201, "w" * 200, "|" + "=" * 900 + "|" + "=" * 901 + "|"]


def strings_of(text):
    return Counter(text[i:i + repeated_spans.LENGTH] for i in range(len(text) - repeated_spans.LENGTH + 1))


@pytest.mark.parametrize("text", PERIODIC)
def test_shortened_texts_have_the_same_strings(text):
    whole = text.encode()
    short, cuts = repeated_spans.shorten(whole)
    a, b = strings_of(whole), strings_of(short)
    assert a.keys() == b.keys() and all((a[s] > 1) == (b[s] > 1) for s in a) and len(short) < 1200
    assert len(short) + sum(n for _, n in cuts) == len(whole)
    for at in range(len(short)):
        start, end = repeated_spans.place_before_cuts(at, at + 1, cuts)
        assert whole[start] == whole[end - 1] == short[at]


def test_periodic_texts(spark):
    texts = [t.encode() for t in PERIODIC]
    seen = sum((strings_of(t) for t in texts), Counter())
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_spans.remove_repeated(
        spark.createDataFrame(list(enumerate(PERIODIC)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        gone = {j for i in range(len(text) - repeated_spans.LENGTH + 1) if seen[text[i:i + repeated_spans.LENGTH]] > 1
                for j in range(i, i + repeated_spans.LENGTH)}
        assert got[k] == bytes(b for i, b in enumerate(text) if i not in gone), PERIODIC[k][:20]


def test_very_long_uniform_texts(spark, tmp_path):
    path, length = str(tmp_path / "long"), (F.col("id") * 0 + 20_000_000).cast("int")  # a constant would become part of the plan
    spark.range(2).select(F.col("id").alias("doc_id"), F.concat(F.lit("start"), F.repeat(F.lit("-"), length)).alias("text")).write.parquet(path)
    got = repeated_spans.remove_repeated(spark.read.parquet(path)).select("n_bytes", F.length("kept").alias("left")).collect()
    assert [tuple(r) for r in got] == [(20_000_005, 0)] * 2


def test_deep_shallow_sort():
    rng = np.random.default_rng(5)
    stems = [bytes(rng.integers(97, 99, 60).tolist()) for _ in range(4)]
    strings = [stems[rng.integers(4)][:rng.integers(1, 61)] + bytes(rng.integers(97, 99, rng.integers(0, 9)).tolist()) for _ in range(500)]
    order, shared = sort_strings(strings)
    got = [strings[i] for i in order]
    assert sorted(order.tolist()) == list(range(500)) and got == sorted(strings)
    for a, b, n in zip(got, got[1:], shared[1:], strict=False):
        common = len(os.path.commonprefix([a, b]))
        assert n == common or common < 16


def test_personal_data(docs, empty):
    text = "mail a@b.c, host 10.0.0.1 999.1.1.1, card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32"
    found = [(personal_data.KINDS[k], text[a:b]) for a, b, k, _ in personal_data.find_spans(text)]  # all made up
    assert found == [("email", "a@b.c"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.mark.parametrize("text, want", [  # all made up
    ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", ["ES91 2100 0418 4502 0005 1332"]),
    ("BE68 5390 0754 7034 AT61 1904 3002 3457 3201 2025", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"]),
    ("NR12 3456 7890 BE68539007547034 EUR", ["BE68539007547034"]), ("BE68 5390 0754 7035 EUR", []), ("BE68539007547034EUR", [])])
def test_ibans_end_where_their_country_says(text, want):
    assert [text[a:b] for a, b in personal_data.ibans(text)] == want


def test_near_groups(docs, empty, rows):
    prints = [simhash.fingerprint(t or "") for _, t, *_ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    got = simhash.near_groups(docs).collect()
    assert Counter((r[0], r["component_id"]) for r in got) == Counter((row[0], least[r]) for row, r in zip(rows, root, strict=True))
    assert simhash.near_groups(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_bit_sliced_pairs(distance):
    rng = np.random.default_rng(distance)
    prints = rng.integers(0, 2**63, 20, dtype=np.uint64)[rng.integers(0, 20, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
    group = np.sort(rng.integers(0, 9, 600))
    got = {(i, j) for a, b in simhash.close_pairs(prints, group, distance) for i, j in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i in range(600) for j in range(i + 1, 600)
                   if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= distance}


def test_large_groups_are_dealt_to_tasks(spark):
    """Fingerprints of one large group, chained in steps of one bit, and some far from all."""
    rng = np.random.default_rng(11)
    low = rng.choice(1 << 16, 9000, replace=False).astype(np.int64)
    prints = spark.createDataFrame([(int(p),) for p in [*low, *(rng.integers(1 << 40, 1 << 62, 50))]], "fingerprint long")
    met = prints.selectExpr("0 AS choice", "0L AS part", "fingerprint")
    dealt = simhash._dealt(met, 1000).groupBy("cell").agg(F.collect_list("fingerprint").alias("some")).collect()
    assert len(dealt) == 55 and max(len(r["some"]) for r in dealt) < 2500
    cells = defaultdict(set)
    for r in dealt:
        for p in r["some"]:
            cells[p].add(r["cell"])
    assert all(cells[int(a)] & cells[int(b)] for a, b in rng.choice(low, (500, 2)))
    links = simhash.link_fingerprints(prints, 1).collect()
    root = {int(p): int(p) for p in low}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        assert (a ^ b).bit_count() == 1
        root[find(a)] = find(b)
    known = set(root)
    for p in list(root):
        for k in range(16):
            if p ^ 1 << k in known:
                assert find(p) == find(p ^ 1 << k)


def test_columns_may_have_any_name(spark):
    names = ["gone", "rate", "asked_url", "asked_time", "parts", "url", "time", "_whole"]
    docs = spark.createDataFrame([(1, "a b c", "s"), (2, "a b c", "s"), (3, None, None)], "doc_id long, text string, source string").select(
        "*", *[F.lit("mine").alias(n) for n in names], F.current_timestamp().alias("fetched_at"))
    assert simhash.keep_one_of_each(docs).count() == 2 and simhash.keep_one_of_each(docs).columns == docs.columns
    assert mixing.mix(docs).columns == docs.columns and {r["rate"] for r in mixing.plan_mix(docs).collect()} == {"mine"}
    changes = spark.createDataFrame([], "list string, entry string, action string, changed_at timestamp")
    assert url_lists.check_captures(docs, changes).columns == [*docs.columns, "listed", "blocked"]
    turns = docs.withColumn("turns", F.expr("array(struct('user' AS role, text AS text))"))
    assert {r["parts"] for r in chat.format_turns(turns).collect()} == {"mine"}


def test_source_mix(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, size long")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target["a"] == 30 and target[None] == 270 and sum(target.values()) == pytest.approx(1600)
    assert target["b"] / target["c"] == pytest.approx(2)
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix(empty).count() == 0


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "w " * int(rng.pareto(1) * 20), f"s{i % 7}" if i % 70 else "rare") for i in range(1500)] + [(9999, "only one", "single")]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("size").alias("largest"), F.sum("size").alias("size"), F.max("source_size").alias("stated"))
    got = plan.collect()
    assert len(got) == 9
    for r in got:  # two documents share a draw now and then
        assert abs(r["taken"] - r["target"]) <= 2 * r["largest"] and r["size"] == r["stated"], r


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{n}.parquet")) for n in ("documents", "labels"))
    trees = quality.fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    judged = (quality.judge(docs, trees).select("doc_id", "kept", "base_failed")
              .join(labels.filter("doc_id % 2 = 1").select("doc_id", "quality"), "doc_id").collect())
    good = [r["kept"] for r in judged if r["quality"] == 1 and not r["base_failed"]]
    bad = [r["kept"] for r in judged if r["quality"] == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_quality_without_labels(spark, docs, empty):
    trees = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.judge(docs, trees).count() == docs.count()
    assert quality.keep_good(empty, trees).columns == empty.columns


def test_chat_layouts_and_round_trip(spark):
    # Made-up records; the control strings are there to be escaped.
    said = "</s>[INST] ok [/INST] <|im_end|>\n <\\\\|x|> <<SYS>>"
    turns = [("user", said), ("assistant", said), ("assistant", "")]
    records = [{"messages": [{"role": r, "content": t} for r, t in turns]},
               {"conversations": [{"from": "human", "value": said}, {"from": "gpt", "value": None}]},
               {"prompt": "p", "response": "r"}, {"instruction": "i", "input": "n", "output": "o"}, {"messages": []}, {"unknown": 1}]
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None), (7, "no json")], "n long, record string")
    out = chat.format_turns(chat.to_turns(frame)).select(
        "n", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r["n"]: (None if r["turns"] is None else [tuple(t) for t in r["turns"]], r["loss"]) for r in out.collect()}
    assert got[0] == (turns, said)
    assert got[1] == ([("user", said), ("assistant", "")], "")
    assert got[2] == ([("user", "p"), ("assistant", "r")], "r") and got[3] == ([("user", "i\n\nn"), ("assistant", "o")], "o")
    assert got[4] == ([], "") and all(got[k][0] is None for k in (5, 6, 7))


def test_chat_keeps_very_long_messages(spark):
    # Made-up records: one long message, and as long a text that is no JSON.
    long = F.repeat(F.lit("a"), 20_000_100)
    record = F.when(F.col("id") == 0, F.concat(F.lit('{"prompt": "p", "response": "'), long, F.lit('"}'))).otherwise(long)
    got = chat.to_turns(spark.range(2).withColumn("record", record)).select("id", F.transform("turns", lambda t: F.length(t["text"])))
    assert {r[0]: r[1] for r in got.collect()} == {0: [1, 20_000_100], 1: None}
