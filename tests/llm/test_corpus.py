"""Corpus operators against brute force, exact round trips and odd rows; all texts here are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tickloom.llm import conversations, decontamination, language, licences, nearest, packing, repeats, simhash, token_files, urls
from tickloom.llm.graph import connected_components
from tickloom.llm.tokens import WordEncoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, component_id string, seed string"


def table(spark, texts, langs=None):
    """Documents with columns whose names operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(k, t, lang, "own", "own") for k, (t, lang) in enumerate(zip(texts, langs))], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = words(rng, 60)
    base = [words(rng, 80) for _ in range(20)]
    near = base[0].replace(" ", "  ", 1)
    return base + [base[1], near, words(rng, 30) + " " + shared, shared + " " + words(rng, 30), shared + shared, "", None, "é" * 300, "x " * 20_000]


def test_removed_bytes_match_brute_force(spark, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                keep[i : i + 100] = False
            seen.add(data[i : i + 100])
        want[k] = (len(data), int((~keep).sum()))
    got = repeats.without_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed) for r in got} == want
    assert repeats.without_repeats(table(spark, [])).count() == 0


@pytest.mark.parametrize("collection", [repeats.COLLECTION, 3])
def test_passages_with_many_surroundings_match_brute_force(spark, monkeypatch, collection):
    monkeypatch.setattr(repeats, "COLLECTION", collection)  # a small one sends seeds the way of very frequent ones
    rng = random.Random(8)
    passage = words(rng, 60)
    made = []
    for _ in range(40):
        start = rng.randint(0, 200)
        made.append(words(rng, 10) + passage[start : start + rng.randint(60, 180)] + words(rng, 10))
    seen, want = set(), {}
    for k, text in enumerate(made):
        keep = np.ones(len(text), bool)
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                keep[i : i + 100] = False
            seen.add(text[i : i + 100])
        want[k] = "".join(np.array(list(text))[keep])
    assert {r.doc_id: r.kept for r in repeats.without_repeats(table(spark, made)).collect()} == want


def test_repeated_rows_keep_one_text(spark):
    rng = random.Random(9)
    first, second = words(rng, 60), words(rng, 60)
    docs = spark.createDataFrame([(4, first), (4, first), (5, second), (5, words(rng, 60))], "doc_id long, text string")
    got = repeats.without_repeats(docs).collect()
    assert sorted(r.kept for r in got if r.doc_id == 4) == ["", first]
    assert sum(r.n_removed for r in got if r.doc_id == 5) == 0 and len(got) == 4
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted((r.doc_id, len(r.text)) for r in cut)[:2] == [(4, 0), (4, len(first))] and len(cut) == 4


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_finds_all_repeated_strings(seed):
    rng = random.Random(seed)
    pool = [rng.choice("ab") for _ in range(60)]
    made = ["".join(pool[i : i + rng.randint(0, 40)]).encode() for i in (rng.randint(0, 30) for _ in range(12))]
    seen, want = set(), set()
    for k, t in enumerate(made):
        for i in range(len(t) - 5):
            (want.add((k, i)) if t[i : i + 6] in seen else seen.add(t[i : i + 6]))
    text, start = repeats.repeated_strings(made, 6)
    assert set(zip(text.tolist(), start.tolist())) == want


def test_near_duplicates_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicate_classes(table(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    assert [int(got[k].fingerprint, 16) for k in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == label


def test_vantage_tree_loses_no_pair():
    rng = np.random.default_rng(2)
    points = np.unique(rng.integers(0, 1 << 62, 1_500, dtype=np.uint64))
    points = np.unique(np.concatenate([points, points[:300] ^ np.uint64(5), points[:100] ^ np.uint64(1)]))
    found = {(int(a), int(b)) for i, j in simhash.close_pairs(points, points, 2) for a, b in zip(i, j)}
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))
    tree = simhash.shard_tree(points, 4)
    rows, shard = simhash.visits(points, tree, 2)
    home = dict(zip(*(x.tolist() for x in simhash.visits(points, tree, 0))))
    visited = set(zip(rows.tolist(), shard.tolist()))
    assert all((b, home[a]) in visited for a, b in found)


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(3, 20)] + [(50, 40), (40, 50), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**{k: 3 for k in range(3, 21)}, 40: 40, 50: 40}


@pytest.mark.parametrize("name, keeps_blanks", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_encoder_equals_whole_text(name, keeps_blanks, texts):
    from tokenizers import Tokenizer

    whole, by_word = Tokenizer.from_file(tokenizer_path(name)), WordEncoder(tokenizer_path(name), keeps_blanks)
    rng = random.Random(11)
    parts = [" ", " ", " ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "HEPS\u0130", "e\u0301", "\u0301", "\u03a3\u0391\u03a3", "Don't", "'s", ",", ".", "12", "\u00bd", "\u4e2d\u6587", "<|endoftext|>", "<|startoftext|>", "house", "\u00c9t\u00e9", "_", "\U0001f600"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4_000)]
    for text in [*filter(None, texts), " a  b\n\nc ", "x \ny", "a\tb, c.", "Don't. I'll", "ΣΑΣ İ É", "<|endoftext|> 12 345", *made]:
        assert by_word.ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text[:80])


def test_token_frames_decode_from_any_place():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 700_000), 49_000).astype("<u4")
    data = token_files.encode_frame([3, 9], [1, len(ids) - 1], ids)
    frame = token_files.Frame(data)
    assert (frame.ids() == ids).all() and (frame.read(555_555, 77_777) == ids[555_555:633_332]).all()
    with pytest.raises(ValueError):
        token_files.Frame(data[:-4] + bytes(4)).ids()


def test_stored_tokens_and_packing(spark, texts, tmp_path):
    docs = table(spark, texts)
    token_files.write_tokens(docs, tokenizer_path("word_bpe_49k.json"), str(tmp_path / "tokens"))
    rows = sorted(token_files.read_token_documents(spark, str(tmp_path / "tokens")).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert rows[texts.index(None)].ids_crc32 == zlib.crc32((2).to_bytes(4, "little"))
    packed = packing.packed_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=64).toPandas()
    by = packed.sort_values(["sequence_id", "offset"])
    room = by.groupby("sequence_id").length
    assert room.sum().max() <= 64 and (by.offset == room.cumsum() - by.length).all()
    assert sum(sorted(room.sum())[:2]) > 64  # no two sequences fit into one


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 5, 5, 3, 3, 4])
    bins = packing.improve([[0, 4], [1, 2], [3, 5], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(k for b in bins for k in b) == list(range(7))


def test_language_of_unseen_documents(spark):
    said = {"en": "the house is on the hill and the river runs below it", "de": "das haus steht auf dem berg und der fluss ist darunter", "es": "la casa esta en la colina y el rio corre debajo"}
    model = language.fit(table(spark, [*said.values(), None], [*said, "en"]))
    got = language.predict(table(spark, ["the hills and the rivers", "der berg und das wasser", "las casas y los rios", "12 345", None]), model).collect()
    assert [r.lang_pred for r in sorted(got)] == ["en", "de", "es", "und", "und"]
    assert language.fit(table(spark, [])).predict("any text") == ("und", 0.0)


def test_pipeline_keeps_documents_without_any_label(spark, tmp_path):
    rng = random.Random(6)
    table(spark, [words(rng, 80), words(rng, 80), "12 345", None]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words(rng, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == {0, 1}


def test_leaks_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id long, text string")
    docs = table(spark, ["x y " + item.upper() + ". z", "seven eight nine, ten eleven twelve q one two three four five six", "one two three four five and no more", "short one", None])
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in decontamination.leaks(docs, items).collect()} == {(0, 7, 1), (1, 7, 2)}


def test_licence_expressions(spark):
    assert licences.postfix("MIT OR (GPL-2.0 AND Apache-2.0) */") == ["MIT", "GPL-2.0", "Apache-2.0", "AND", "OR"]
    assert licences.postfix("MIT OR") == [] and licences.evaluate("(MIT") is None
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, pytest.approx(0.6))
    rows = sorted(licences.licence_findings(table(spark, ["The MIT-License; mit license", "SPDX-License-Identifier: ISC OR MPL-2.0", None])).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [(5, 2, 1, 3, "mit"), (8, 0, None, None, "isc,mpl"), (0, 0, None, None, "")]


def test_phrase_places_match_brute_force():
    rng = random.Random(14)
    automaton = licences._automaton()
    for n in (0, 5, 300, 20_000):
        said = rng.choices(["MIT", "license", "apache", "general", "public", "x"], k=n)
        low = [w.lower() for w in said]
        places = [k for phrase in licences.PHRASES for k in range(n) if low[k : k + len(phrase.split())] == phrase.split()]
        got = licences.scan(", ".join(said), automaton)
        assert got[:4] == (n, len(places), min(places, default=None), max(places, default=None))


def test_url_rules_and_words():
    assert urls.split_url("https://A.Example.org/en/1?x=/#y") == ("a.example.org", "/en/1") and urls.split_url("no scheme") == ("", "")
    assert urls.fitting_rule("a.example.org", "/en/12", urls.RULES) == "example.org/en/1"
    assert urls.fitting_rule("example.org", "", urls.RULES) is None
    assert urls.split_name("freebets", [(0, 4, 9), (4, 4, 5), (4, 2, 2)], 16) == ["free", "bets"]


def test_host_words_come_from_every_page(spark):
    common = [(k, "https://example.org/", "<p>other words</p>") for k in range(3_000)]
    rare = [(3_000 + k, f"https://Free{name}.example.com/", f"<b>free</b> {name}<script>freecasino</script>") for k, name in enumerate(["casino", "poker", "bingo"])]
    pages = spark.createDataFrame([*common, *rare, (4_000, None, None)], "page_id long, url string, html string")
    counts = urls.word_counts(pages)
    assert {tuple(r) for r in counts.collect()} == {("other", 3_000), ("words", 3_000), ("free", 3), ("casino", 1), ("poker", 1), ("bingo", 1)}
    hosts = spark.createDataFrame([(f"free{name}.a1",) for name in ("casino", "poker", "bingo")] + [("",)], "host string")
    got = {r.host: r.host_words for r in urls.host_words(hosts, counts).collect()}
    assert got == {"": [], **{f"free{name}.a1": ["free", name, "a", "#"] for name in ("casino", "poker", "bingo")}}


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    made = rng.integers(-9, 9, (300, 6))
    made[100:200] = made[100]
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    got = nearest.top_matches(spark.createDataFrame(rows, "vec_id long, v array<long>"), "vec_id % 20 = 0", 5).collect()
    want = set()
    for q in range(0, 300, 20):
        order = [k for k in np.lexsort((np.arange(300), -(made @ made[q]))) if k != q][:5]
        want |= {(q, n + 1, int(k), int(made[k] @ made[q])) for n, k in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_quotes_become_threads(spark):
    said = [(1, "Shall we meet?"), (2, "Yes, at noon.\n> shall  we meet?"), (3, "Fine\n> Yes, at noon.\n>> Shall we meet?"), (4, "Other"), (5, "> never said\nHm"), (6, None)]
    got = conversations.threads(spark.createDataFrame(said, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth, r.text) for r in got} == {(1, 1, 0, "Shall we meet?"), (2, 1, 1, "Yes, at noon."), (3, 1, 2, "Fine"), (4, 4, 0, "Other"), (5, 5, 0, "Hm"), (6, 6, 0, "")}


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_equal_texts_are_told_apart_by_what_they_quote(spark, coalesced):
    rng = random.Random(4)
    chains, said, want = [], [], {}
    for k in range(400):
        above = rng.choice(chains[-20:]) if chains and rng.random() < 0.9 else []
        chains.append([rng.choice(["Thanks", "Yes", "No", f"Point {k}"]), *above][:4])
        said.append((k, "\n".join(">" * level + " " * (level > 0) + text for level, text in enumerate(chains[k]))))
        quoted = chains[k][1:]
        shared = {j: next((n for n, (a, b) in enumerate(zip(quoted, chains[j])) if a != b), min(len(quoted), len(chains[j]))) for j in range(k)}
        want[k] = max((j for j in shared if quoted and shared[j]), key=lambda j: (shared[j], j), default=None)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)  # without it, equal texts spread over several ranges
    try:
        got = conversations.threads(spark.createDataFrame(said, "message_id long, text string")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.message_id: r.parent_id for r in got} == want
