"""Each operator against a brute-force version, on small rows made up here."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlens.llm import (credentials, exact, language_model, mixing, near_copies, packing, quality_model,
                          repeated_passages, rules, token_files)
from cartlens.llm.components import connected_components
from cartlens.llm.elias_fano import Sequence, encode
from cartlens.llm.tokens import TextEncoder, default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept boolean, _salt string, n_words string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeilmnorstu"), rng.integers(2, 9))) for _ in range(n))


def made_up_texts():
    base = prose(1, 200)
    words = base.split()
    shared = prose(2, 70)
    return {
        1: base, 2: base, 3: base.upper(), 4: " ".join([*words[:90], "changed", *words[91:]]),
        5: prose(3, 120) + " " + shared + " " + prose(4, 60), 6: prose(5, 40) + " " + shared, 7: prose(6, 300),
        8: "", 9: None, 10: "two words", 11: "two words", 12: "Été ß 日本 don't\t\n\x0b naïve\r\n <|endoftext|>",
        13: "again and again we say it " * 30, 14: "line one\nline one\n\nline two\nline one", 15: prose(7, 3000),
        16: "x" * 5000, 17: "\n \n", 18: "### $$$ %%% " * 20,
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 7 else f"s{i % 3}", None, "x", None) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows + [rows[0], (None, "no id at all", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_grouping_by_text(docs, none):
    rows = [(r.doc_id, lowered(r.text)) for r in docs.collect()]
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[t].append(-1 if i is None else i)
    got = exact.exact_copies(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        ids = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size) == (None if max(ids) < 0 else max(ids), len(ids))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert exact.exact_copies(none).count() == 0


def test_a_text_that_fills_most_rows_is_combined_over_salts(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, concat('t', id), 'Same') text")
    got = exact.exact_copies(rows).where("group_size > 1").distinct().select("keep_id", "group_size").distinct().collect()
    assert [tuple(r) for r in got] == [(2999, 2000)]


def brute_links(rows, similarity=0.8):
    sets = []
    for i, t in rows:
        w = WORD.findall(lowered(t))
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    return {(a, b) for a, s in enumerate(x[1] for x in sets) for b, t in enumerate(x[1] for x in sets)
            if a != b and s and t and len(s & t) >= similarity * len(s | t)}, sets


def test_near_copies_match_all_pairs(spark, docs, none, monkeypatch):
    monkeypatch.setattr(near_copies, "MEMBERS_PER_BLOCK", 4)  # also cut buckets into blocks
    base = prose(8, 150).split()
    edited = [(100 + k, " ".join([*base[:3 * k], f"new{k}", *base[3 * k + 1:]])) for k in range(24)]
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id > 1").collect()] + edited
    links, _ = brute_links(rows)
    got = {r.doc_id: r for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    label = list(range(len(rows)))
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b], key=lambda k: rows[k][0])
    for k, (i, _) in enumerate(rows):
        assert got[i].n_links == sum(a == k for a, _ in links)
        assert got[i].class_id == rows[label[k]][0]
    assert near_copies.near_copies(docs).count() == docs.count()
    assert near_copies.one_per_class(docs).where("doc_id in (2, 3, 4, 11)").count() == 0
    assert near_copies.near_copies(none).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50}


def test_repeated_passages_are_found_and_cut(docs, none):
    spans = repeated_passages.repeated_spans(docs).collect()
    found = {(r.doc_id, r.first_doc_id) for r in spans if r.repeated}
    assert (6, 5) in found and (2, 1) in found
    assert not {7, 8, 9, 10, 13, 15, 16} & {r.doc_id for r in spans}
    cut = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    texts = made_up_texts()
    assert cut[5] == texts[5] and len(cut[6]) < len(texts[6]) - 200 and cut[9] is None
    assert repeated_passages.repeated_spans(none).count() == 0


def test_every_repeated_passage_stays_in_its_first_document(spark):
    # The second and third text share a passage that the first one lacks.
    before, added, after = prose(21, 80), "été " + prose(22, 60) + " été", prose(23, 80)
    texts = {1: f"{before} {after}", 2: f"{before} {added} {after}", 3: f"{before} {added} {after}"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeated_passages.without_repeats(table).collect()}
    assert cut[1] == texts[1] and added in cut[2] and len(cut[2]) < len(texts[2]) - 300 and len(cut[3]) < 100
    spans = [r for r in repeated_passages.repeated_spans(table).collect() if r.doc_id == 2]
    assert {(r.first_doc_id, r.repeated) for r in spans} == {(1, True), (2, False)}


def test_a_shared_passage_has_common_chunks_wherever_it_stands():
    passages = [prose(1000 + k, 51)[:250] for k in range(1500)] + ["the " * 60, "a " * 110, "to be " * 40]
    around = [prose(k, 30) for k in range(4)]
    for k, passage in enumerate(passages):
        texts = [f"{around[j]} {passage} {around[j + 1]}".encode() for j in (0, 2)]
        offsets = np.cumsum([0, *map(len, texts)])
        raw = b"".join(texts)
        ends = repeated_passages.chunk_ends(offsets, np.frombuffer(raw, np.uint8)).tolist()
        chunks = [(a >= len(texts[0]), raw[a:b]) for a, b in zip([0, *ends], ends)]
        second = {c for late, c in chunks if late}
        assert sum(len(c) for late, c in chunks if not late and c in second) >= 64, k


def test_rule_measures_match_a_plain_count(docs, none):
    texts = made_up_texts()
    for r in rules.measured(docs.where("doc_id is not null"), rules.cascade(docs)).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        inside = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        measures = {"n_words": len(w), "word_chars": sum(map(len, w)), "n_repeat_words": len(inside),
                    "n_symbols": r.n_symbols, "n_dup_lines": r.n_dup_lines, "n_shouts": text.count("!!"),
                    "n_lettered": len(re.findall(r"[^\W\d_]+", text)), "n_distinct_words": len(set(w))}
        failing = {rule.name for rule in rules.RULES if rule.fails(measures)}
        assert r.rejected_by in failing if failing else r.rejected_by is None
    passed = {r.doc_id for r in rules.passing(docs).collect()}
    assert {5, 6, 7, 15} <= passed and not {8, 9, 13, 18} & passed
    assert rules.passing(none).count() == 0


def test_rules_are_ordered_by_what_earlier_ones_leave():
    rejected = {frozenset("ab"): 90, frozenset("b"): 5, frozenset("c"): 30, frozenset(): 100}
    # b rejects more than a for its cost; after it a has nothing left to reject.
    assert rules.best_order({"a": 1.0, "b": 1.0, "c": 2.0}, rejected) == ["b", "c", "a"]


def test_secrets_and_linked_parts(spark, none):
    # All credentials here are made up for the test.
    bare = "Zm9vYmFyYmF6cXV4" + "Q29ycmVjdEhvcnNlQmF0" + "dGVy"
    texts = {1: f"é token = 'abcdefgh12' and password: short then {'0a' * 20}",
             2: f"AKIA{'B' * 16} goes with {bare} at https://store.example/x", 3: f"only {bare} here",
             4: f"AKIA{'B' * 16} {'far ' * 200} {bare}", 5: None, 6: "token: secret: abcdefghij",
             7: f"aws_access_key_id=AKIA{'B' * 16}\naws_secret_access_key={bare}\n", 8: f"aws_secret_access_key={bare}"}
    got = {r.doc_id: r for r in credentials.find_credentials(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    spans = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.found] for i, r in got.items()}
    assert spans[1] == [("assign", "token = 'abcdefgh12"), ("hex", "0a" * 20)]
    assert [k for k, _ in spans[2]] == ["access", "bare_secret", "endpoint"] and spans[2][1][1] == bare
    assert spans[3] == [] and [k for k, _ in spans[4]] == ["access"] and spans[5] == [] and spans[6] == []
    assert spans[7] == [("access", f"AKIA{'B' * 16}"), ("bare_secret", bare)] and spans[8] == []
    assert credentials.find_credentials(none).count() == 0


def test_mix_reads_everything_once_and_small_sources_more(spark, docs, none):
    rows = [(i, "a b c d", "big" if i % 10 else "small") for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), 3.0).toPandas()
    reads = got.groupby("source")["doc_id"].value_counts()
    assert reads["big"].eq(1).all() and len(reads["big"]) == 1800
    assert reads["small"].between(2, 3).all() and len(reads["small"]) == 200
    words = got.groupby("source")["mix_words"].sum() / got["mix_words"].sum()
    assert abs(words["small"] - got[got["source"] == "small"]["mix_weight"].iloc[0]) < 0.002
    assert mixing.mix_sources(docs).where("mix_pass = 0").count() == docs.count()
    assert mixing.mix_sources(none).count() == 0


def test_exponent_meets_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    a = mixing.find_exponent(shares, entropy=1.0)
    w = np.array([0.7, 0.2, 0.1]) ** a
    w /= w.sum()
    assert abs(-(w * np.log(w)).sum() - 1.0) < 1e-4


def test_token_files_and_packing_keep_every_id(docs, none):
    plain = Tokenizer.from_file(default_tokenizer())
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    ids = {i: np.array([*plain.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in rows}
    folder, runs = token_files.write_sequences(docs, default_tokenizer(), length=64)
    read = sorted(token_files.read_documents(folder, runs).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in read] == [(i, len(ids[i]), zlib.crc32(ids[i])) for i, _ in rows]
    assert [r.start for r in read] == [0, *np.cumsum([len(ids[i]) for i, _ in rows])[:-1]]
    first = runs.where("n_docs > 0").orderBy("run").first().run
    assert len(token_files.sequence(token_files.open_run(folder, first)[0], 0)) == 64

    packed = packing.pack_documents(docs, default_tokenizer(), 256).toPandas()
    assert packed["length"].sum() == sum(len(ids[i]) for i, _ in rows)
    for r in packed.dropna().itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
    for _, bin_ in packed.sort_values("offset").groupby("sequence_id"):
        assert (bin_["offset"] == bin_["length"].cumsum() - bin_["length"]).all() and bin_["length"].sum() <= 256
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert token_files.read_documents(*token_files.write_sequences(none, default_tokenizer())).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_have_the_ids_of_any_tokenizer(name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    plain, texts = Tokenizer.from_file(path), ["two words", " a  b\n\nC, don't\t(d) ", "", None, "\n", prose(5, 80), "two words"]
    ids, first = TextEncoder(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [
        [*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_two_small_pieces_replace_a_loose_one():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_elias_fano_finds_what_is_there():
    rng = np.random.default_rng(0)
    for top in (5, 1000, 2 ** 40, 2 ** 64 - 1):
        values = np.sort(rng.integers(0, top, 3000, dtype=np.uint64, endpoint=True))
        coded = Sequence(encode(values, "x"), "x")
        asked = np.concatenate([values, rng.integers(0, top, 3000, dtype=np.uint64, endpoint=True)])
        assert (coded.access(np.arange(3000)) == values).all()
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()
        assert ((coded.find(asked) >= 0) == np.isin(asked, values)).all()


def test_language_model_matches_counts(spark, docs, none):
    texts = ["a b a b a", "a b c", "A B", None]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = collections.Counter(w for t in texts for w in [*lowered(t).split(), "\n"])
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    asked = spark.createDataFrame([(1, "a b zzz"), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(asked, model).collect()}
    floor = model.n_tokens + 0.1 * (model.n_words + 1)
    assert got[1].n_known == 3 and got[1].n_tokens == 4
    assert got[1].base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / floor) for w in ["a", "b", "zzz", "\n"]))
    # P(b | a) = (4 - d) / 5 + rest * P(b), each rounded down to a twentieth of a power of ten.
    p_a, p_b, d = (5 - .75) / model.n_tokens, (4 - .75) / model.n_tokens, .75
    p_end = (4 - d) / model.n_tokens
    exact_score = np.log10(p_a * ((4 - d) / 5 + (1 - (4 - d) / 5) * p_b) * (d * model.n_words / model.n_tokens) * p_end)
    assert exact_score - 0.6 < got[1].score <= exact_score + 1.2
    assert language_model.score(docs, language_model.train(none)).count() == docs.count()


def test_language_model_keeps_ngrams_seen_once(spark):
    table = spark.createDataFrame([(1, "p q r s")], "doc_id long, text string")
    got = language_model.score(table, language_model.train(table)).first().score
    # Every n-gram has a quarter of its context's weight, and three quarters go to the shorter one.
    one = .25 / 5
    two = .25 + .75 * one
    three = .25 + .75 * two
    expected = np.log10(one) + np.log10(two) + 3 * np.log10(three)
    assert expected - 0.5 < got <= expected + 1e-9


@pytest.mark.parametrize("hot_share", [1000, 10])
def test_language_model_matches_brute_force_over_many_shards(spark, monkeypatch, hot_share):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 3000)
    monkeypatch.setattr(language_model, "BYTES_PER_WORD_SHARD", 9000)
    monkeypatch.setattr(language_model, "HOT_SHARE", hot_share)
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, rng.integers(0, 60)) % 3000) for _ in range(700)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    model = language_model.train(rows.where("doc_id < 600"))
    assert len(model.levels[0].sizes) > 2 and len(model.levels[2].sizes) > 2
    tokens = [[*t.split(), "\n"] for t in texts]
    grams = [collections.Counter(tuple(t[i:i + n]) for t in tokens[:600] for i in range(len(t) - n + 1))
             for n in (1, 2, 3)]
    assert [int(level.before[-1]) for level in model.levels] == [len(g) for g in grams]
    n_tokens, n_words = sum(grams[0].values()), len(grams[0])
    after = [collections.Counter(g[:-1] for g in level) for level in grams]

    def coded(p):
        return 10.0 ** (-int(language_model.to_code(np.array([p]))[0]) / 20)

    def probability(gram):
        n = len(gram)
        if n == 1:
            return (grams[0][gram] - .75 if gram in grams[0] else .75 * n_words) / n_tokens
        context = gram[:-1]
        p = probability(gram[1:])
        if not after[n - 1][context]:
            return p
        total = grams[n - 2][context]
        hot = total * hot_share > n_tokens
        rest = .75 * after[n - 1][context] / total
        return (coded((grams[n - 1][gram] - .75) / total) if gram in grams[n - 1] else 0) + (rest if hot else coded(rest)) * p

    for r in language_model.score(rows, model).collect():
        t = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(probability(tuple(t[max(0, i - 2):i + 1]))) for i in range(len(t))))


def test_quality_model_on_held_out_documents(spark, none):
    rows = [(i, prose(i, 150 + i) + (" ### %%% $$$" * 60 if i % 3 == 0 else "") + prose(i + 999, 150), int(i % 3 > 0))
            for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table, table.where("doc_id < 160"))
    scores = {r.doc_id: r.score for r in quality_model.score(table, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(q) for i, _, q in rows[160:]) >= 76
    assert quality_model.score(none, quality_model.train(none, none.selectExpr("doc_id", "1 quality"))).count() == 0
    # One passage is too few to tell the labels apart.
    unlearned = quality_model.train(table, table, max_passages=1)
    assert {round(r.score, 6) for r in quality_model.score(table, unlearned).collect()} == {0.5}


def test_one_per_class_keeps_every_text_where_ids_repeat(spark):
    first, second, third = prose(21, 60), prose(22, 60), prose(23, 60)
    near = lambda text: text + " more"
    rows = [(1, first), (2, near(first)), (2, second), (3, third), (3, near(second)), (4, ""), (4, None), (None, third)]
    kept = [r.text for r in near_copies.one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(t or "" for t in kept if not t) == ["", ""]
    assert sorted(t[:50] for t in kept if t) == sorted(t[:50] for t in (first, second, third))


NAMES = ["_source", "_start", "_raw", "_dropped", "_cuts", "raw", "dropped", "cuts", "cut_id", "dropped_id", "_row",
         "set_digest", "class_id", "digest", "end"]


def test_a_very_common_chunk_is_found_in_every_document(spark, monkeypatch):
    shared = prose(40, 30)
    rows = [(i, f"{prose(i + 50, 20)} {shared} {prose(i + 90, 20)}") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_spans(table).collect()
    assert {(r.doc_id, r.repeated) for r in found if r.first_doc_id == 0} == {(i, i > 0) for i in range(30)}
    monkeypatch.setattr(repeated_passages, "HOT_SHARE", 1)  # no chunk is that common
    assert sorted(map(tuple, found)) == sorted(map(tuple, repeated_passages.repeated_spans(table).collect()))


@pytest.mark.parametrize("operator", [exact.without_copies, near_copies.one_per_class, repeated_passages.without_repeats,
                                      mixing.mix_sources, rules.passing])
def test_columns_of_any_name_come_back_as_they_were(spark, operator):
    rows = [(i, prose(i + 30, 40), "s", *(f"{name} {i}" for name in NAMES)) for i in range(6)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    got = operator(table).select(*table.columns).collect()
    assert sorted(tuple(r) for r in got) == rows
