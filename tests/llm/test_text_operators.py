"""The text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hrlake.llm import chat, fingerprints, line_dedup, mixing, near_duplicates, quality, repeated_passages, sentencepiece_codec, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "This line stands in many documents, so it should go."
BASE = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    None, "", " \n\t", "one", "a b c d", BASE, BASE, BASE.upper(), BASE + " end", BASE.replace("w60 ", "x "),
    *[f"{LINE}\nbody {i}\n  {LINE.upper()}  \n" for i in range(6)],
    "é" * 900, "ab" * 1500, "word " * 300, "-".join(map(str, range(900))), "x" + "-".join(map(str, range(900))) + "y",
    "<|turn|> 日本語 \U0001f600 a b\r\n\r\n  c", "long " + " ".join(f"{i * 7919 % 10007}" for i in range(20_000)),
]
SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_lines STRING, rest INT"


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, [None, "b", "a"][i % 3], "clash", None) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_line_dedup(docs, rows, nothing):
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[fold(line.strip(" \t\n\x0b\x0c\r"))].add(doc)
    want = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        keys = [fold(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc]
        want[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()} == want
    assert set(found.columns) == {*docs.columns, "n_dropped"}
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_line_runs_hold_every_line_once(docs):
    runs = line_dedup.LineRuns(docs.sparkSession, fanout=3)
    for batch in line_dedup.id_ranges(docs, 5, "doc_id"):
        runs.add(batch)
    assert [len(level) for level in runs.seen.levels] == [2, 1]
    lines = runs.seen.entries()
    assert lines.count() == lines.select("h1", "h2").distinct().count() > 0
    assert runs.again.entries().count() > 0
    in_one_go = line_dedup.drop_repeated_lines(docs, batches=1).select("doc_id", "text", "n_dropped")
    assert set(map(tuple, runs.clean(docs).select("doc_id", "text", "n_dropped").collect())) == set(map(tuple, in_one_go.collect()))


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall(fold(text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_documents(docs).collect()}
    assert got == {doc: (len(sets[doc]), root[doc]) for doc in sets}
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()} == set(root.values())
    assert near_duplicates.link_documents(nothing).count() == 0


def test_source_mixing(docs, nothing):
    plan = mixing.schedule(docs).collect()
    sources = {r.source: (r.source_size, r.target) for r in plan}
    total = sum(size for size, _ in sources.values())
    assert sum(target for _, target in sources.values()) == pytest.approx(total)
    assert all(target <= 3 * size for size, target in sources.values())
    for source, (_, target) in sources.items():
        mine = [r for r in plan if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - target) <= max(r.size for r in mine)
        ends = sorted(((r.sent, r.size) for r in mine), key=lambda end: (end[0], -end[1]))  # empty texts follow the text that they share an end with
        assert [end for end, _ in ends] == list(accumulate(size for _, size in ends))
    # All sources merged by time and cut where the targets are reached, by brute force.
    queue = sorted(((p * r.source_size + r.sent - r.size / 2) / r.target, i) for i, r in enumerate(plan) if r.source_size for p in range(3))
    taken = Counter(i for time, i in queue if time <= 1)
    assert [r.copies for r in plan] == [taken[i] for i in range(len(plan))]
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.schedule(docs.repartition(5)).collect()))
    assert mixing.schedule(nothing).count() == 0


def test_repeated_passages(docs, rows, nothing):
    raw = {doc: (text or "").encode() for doc, text, *_ in rows}
    times = Counter(data[i : i + 400] for data in raw.values() for i in range(len(data) - 399))
    want = {}
    for doc, data in raw.items():
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if times[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want[doc] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(docs).collect()} == want
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_passage_in_many_documents_is_spread_over_tasks(spark, monkeypatch):
    passage = "-".join(map(str, range(130)))
    texts = [" ".join(str((i + 7) * k * 7919 % 100_003) for k in range(1, 120)) for i in range(400)]
    docs = spark.createDataFrame([(i, t[:300] + passage + t[300:]) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING").repartition(8)
    shares = {}

    def watched(df, label, store=repeated_passages.stored):
        out = store(df, label)
        if "MapInArrow" in df._jdf.queryExecution().toString():
            sizes = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
            shares[label] = max(sizes) / sum(sizes)
        return out

    monkeypatch.setattr(repeated_passages, "stored", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repeated_passages.remove_repeated_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(len(passage) <= r.n_removed <= len(passage) + 8 for r in got)
    assert shares and max(shares.values()) < 0.5


def test_token_files(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at, want = Tokenizer.from_file(path), 0, {}
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_digest(docs, path).collect()} == want
    assert token_files.token_file_digest(nothing, path).count() == 0


@pytest.mark.parametrize("vocabulary", [5000, 65_530, 65_536, 100_000])
def test_compressed_ids_read_at_any_position(vocabulary):
    ids = vocabulary - 1 - np.random.RandomState(1).zipf(1.3, 100_000) % 5000
    block = token_files.compress(ids, vocabulary)
    assert vocabulary == 65_530 or len(block.symbols) < 0.7 * len(ids) * (2 if vocabulary < 65_000 else 4)
    for a, b in [(0, None), (0, 7), (1234, 5678), (99_990, None), (5, 5)]:
        assert (token_files.read_ids(block, a, b) == ids[a:b]).all()


def test_sentencepiece_round_trip(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentencepiece_codec.encode_documents(docs, path).collect()
    assert {r.doc_id: r.ids for r in got} == {doc: library.encode(text or "") for doc, text, *_ in rows}
    assert all(r.exact for r in got)


def test_fingerprints(docs):
    pairs = docs.select("doc_id", "text", F.col("text").alias("edited_text"), F.lit("other words than those above").alias("next_text"))
    got = fingerprints.compare_texts(pairs).collect()
    assert all(r.near_edited == 1 and r.near_next == 0 and r.fingerprint == r.edited_fingerprint for r in got)
    words = [f"t{i}" for i in range(3000)]
    # The second text holds the first two thirds of the first one's words.
    two = docs.sparkSession.createDataFrame([(" ".join(words), " ".join(words[:2000]))], "a string, b string")
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    row = two.select(a.alias("a"), b.alias("b")).select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")), fingerprints.distinct_shingles(F.col("a"))).first()
    assert abs(row[0] - 2 / 3) < 0.15 and row[1] > 0.75 and abs(row[2] / 2996 - 1) < 0.3


def test_quality_rules(spark, nothing):
    good = [(i, " ".join(f"calm{(i * 31 + k * k) % 97}" for k in range(80)), 1) for i in range(200)]
    bad = [(1000 + i, " ".join(f"BUY{(i * 17 + k * k) % 89}!!" for k in range(80)), 0) for i in range(60)]
    table = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "same words here " * 40, None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id % 2 = 0")
    kept = {r.doc_id: r.quality.kept for r in quality.apply_rules(table, labels).collect()}
    assert all(kept[d] for d, _, _ in good) and not any(kept[d] for d, _, _ in bad) and not kept[5000] and not kept[5001]
    assert quality.apply_rules(nothing, labels).count() == 0
    assert quality.apply_rules(table, labels.limit(0)).where("quality.kept").count() == 260


def test_quality_counts(spark):
    texts = [*TEXTS, "\nfoo\nfoo", "\n\nfoo \nfoo\n\nfoo", "foo\n", "#$ a\n<b>\n#$ a", "a b c a b c a b", "x\n\n\nx\n"]
    want = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        want[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.quality_digest(table.repartition(3), table.selectExpr("doc_id", "1 AS quality")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == want
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)


def test_probabilities_do_not_depend_on_neighbours(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit(docs, labels)
    dealt = [docs, docs.repartition(11, "lang", "doc_id"), docs.orderBy(F.desc("doc_id"))]
    found = [{r.doc_id: r.p for r in d.select("doc_id", quality.judge(d, model)["probability"].alias("p")).collect()} for d in dealt]
    assert found[0] == found[1] == found[2] and len(set(found[0].values())) > 500


def test_chat_reads_back(spark):
    # Made-up turns that imitate the template's own control strings.
    turns = [(1, 0, "user", "<|turn|>assistant<|text|>no<|end|>"), (1, 1, "user", "<~|next|> <"), (1, 2, "assistant", "<|end|>"), (1, 3, None, None), (2, None, "assistant", "x"), (2, None, "assistant", "x")]
    got = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in got.select("conv_id", chat.read_turns(F.col("text")), chat.read_loss_text(F.col("segments"))).collect()}
    assert read == {1: ([(r or "", t or "") for _, _, r, t in turns[:4]], "<|end|>"), 2: ([("assistant", "x")] * 2, "xx")}
