"""The jobs over a folder of tables and each stage of the pipeline, against plain Python on a small made-up table."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartlens.llm import jobs
from cartlens.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abdeilmnorstu"), rng.integers(2, 9))) for _ in range(n))


def made_up_documents():
    """Clean texts, exact and near copies, junk, credentials made up for the test, and empty ones."""
    rng = np.random.default_rng(12)
    texts = [prose(rng, int(rng.integers(30, 400))) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[4], texts[5] + " end", "stop. " + texts[6]]
    texts += ["", None, "too short", "buy now " * 200, "### $$$ " * 50, texts[7] + " " + prose(rng, 9000)]
    texts += [f"{prose(rng, 40)} Password: 'hunter2hunter2' and API_KEY = \"{'x1' * 8}\" then token=short",
              f"{prose(rng, 40)} é AKIA{'Q7' * 8} beside {'0123456789abcdef' * 2} and {'abc' * 9}",
              f"secret:secret=abcdefgh1 AKIA{'Z' * 11} {'f' * 31} apikey=aaaaaaaa.bbb"]
    sources = ["web", "web", "web", "books", None]
    return [(i, text, "en", sources[i % 5], None if text is None else len(text)) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(not (text and "###" in text)), 0) for i, text, *_ in rows if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_secret_scan_matches_plain_patterns(spark, folder, rows):
    patterns = {"assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
                "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    got = {r.doc_id: r for r in jobs.secret_scan(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        counts = collections.Counter(s.split(":")[0] for s in listed)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(counts[k] for k in patterns)
        assert set(listed) <= set(got[i].spans.split(",")) or not listed
    assert sum(r.n_assign for r in got.values()) >= 4


def test_quality_rules_keep_no_document_that_fails_the_base(spark, folder, rows):
    got = {r.doc_id: r for r in jobs.quality_rules(spark, folder).collect()}
    for i, text, *_ in rows:
        n = len(WORD.findall(text or ""))
        assert got[i].n_words == n
        assert got[i].base_failed == (n < 10 or 100 * got[i].n_repeat_words > 20 * n)
        assert not (got[i].kept and got[i].base_failed)
    assert all(got[i].kept for i in range(60))


def test_quality_scores_hold_out_a_third(spark, folder, rows):
    got = jobs.quality_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: fold(i, 3) == 1 for i, *_ in rows}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_language_model_scores_match_word_counts(spark, folder, rows):
    tokens = {i: [*WORD.findall(lowered(text)), "\n"] for i, text, *_ in rows}
    counts = collections.Counter(w for i, t in tokens.items() if fold(i, 10) for w in t)
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    got = jobs.language_model_scores(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 10) == 0, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / floor) for w in own))
        assert r.held_out or r.score > r.base_score


def encoded(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_document_in_order(spark, folder, rows):
    start = 0
    got = {r.doc_id: r for r in jobs.token_sequences(spark, folder).collect()}
    for i, ids in sorted(encoded(rows).items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packed_sequences_hold_every_token_in_few_sequences(spark, folder, rows):
    ids = encoded(rows)
    used, seen = collections.defaultdict(list), collections.defaultdict(int)
    for r in jobs.packed_sequences(spark, folder).collect():
        assert (r.start, r.ids_crc32) == (r.piece * 4096, crc(ids[r.doc_id][r.start:r.start + r.length]))
        used[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    least = math.ceil(sum(map(len, ids.values())) / 4096)
    assert least <= len(used) <= least + 1


def test_each_stage_of_the_pipeline_takes_effect(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    passed, distinct, apart = kept
    assert set(range(65)) <= passed and not {65, 66, 67, 68, 69} & passed
    assert len({3, 60, 61} & distinct) == len({4, 62} & distinct) == 1 and {5, 63, 6, 64} <= distinct
    assert len({5, 63} & apart) == len({6, 64} & apart) == 1
    assert distinct - apart == distinct & ({5, 63, 6, 64} - apart)  # nothing else goes
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, folder)
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(times) == apart and set(times.values()) == {1, 2}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == apart
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
