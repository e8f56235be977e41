"""Every text operator against its plain version, over small made-up rows with odd ones among
them: nulls, empty texts, repeated rows, a long word, special tokens and control characters."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import plain
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridership.llm import bpe, components, contamination, fingerprints, language, repeats, similarity, suffix_tree, token_files, toxicity, warc
from ridership.sources import files
from ridership.sources.snapshots import shared_dir

DOCUMENTS = "doc_id long, text string, Hits string, removed int, score string"


def prose(seed: int, size: int, vocabulary: int = 300) -> list[str]:
    """Made-up words; few enough that they repeat."""
    rng = random.Random(seed)
    return ["".join(chr(97 + (w * k) % 26) for k in (1, 3, 7, 11)) for w in (rng.randrange(vocabulary) for _ in range(size))]


def some_texts() -> list[str | None]:
    texts = [" ".join(prose(i, 20 + 15 * i)) + "." for i in range(12)]
    near = [" ".join([*prose(11, 185)[:-3], "other", "last", "words"]), texts[5].upper(), texts[5]]
    return [*texts, *near, *plain.ODD_TEXTS]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return some_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "own", 7, None) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def byte_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in df.select("doc_id", *columns).collect()}


def test_fingerprints(docs, texts, none):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(rows, reverse=True)
    for at, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        third = len(text) // 3
        changed = text[: len(text) - third] + following[:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert rows[i].fingerprint == fingerprints.digest(text) and 0 <= rows[i].near_edited <= 1
    assert fingerprints.compare_with_next(none).count() == 0


def test_likeness_falls_with_the_share_of_other_text():
    a, b = " ".join(prose(1, 400)), " ".join(prose(2, 400, 5000))
    marks = [fingerprints.digest(a[: len(a) - cut] + b[:cut]) for cut in (0, 100, 600)]
    near = [fingerprints.likeness(marks[0], m) for m in marks]
    assert near[0] == 1.0 > near[1] > near[2] > fingerprints.likeness(marks[0], fingerprints.digest(b))


def test_contamination(spark, docs, texts, none):
    items = [("b", " ".join(prose(4, 80)[10:40])), ("a", "A b, C"), ("empty", "!"), ("null", None), ("b", " ".join(prose(4, 80)[10:40]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(contamination.contamination_report(docs, benchmark), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    want = plain.contamination(texts, items)
    assert got == dict(enumerate(want)) and any(w[-1] for w in want)
    kept = contamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.Hits for r in kept.collect()} == {"own"}
    assert {r.doc_id for r in kept.collect()} == {i for i, w in enumerate(want) if not w[-1]}
    assert contamination.contamination_report(none, benchmark).count() == 0
    assert not contamination.contamination_report(docs, benchmark.limit(0)).filter("contaminated").count()


def test_a_benchmark_larger_than_one_pass_is_searched_for_in_full(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(contamination, "PASS_BYTES", 50)
    items = [(str(i), " ".join(prose(i, 60)[5:25])) for i in range(4)]
    found = contamination.contamination_report(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == dict(enumerate(plain.contamination(texts, items)))


@pytest.mark.parametrize("file_bytes, range_bytes", [(256 << 20, 16 << 20), (3000, 700)])
def test_archives_split_anywhere(spark, monkeypatch, tmp_path, file_bytes, range_bytes):
    monkeypatch.setattr(warc, "FILE_BYTES", file_bytes)
    noise = np.random.default_rng(1)
    html = [None, "", "<p>é</p>", "x" * 1000, "x" * 1000, "y" * 999, "y" * 999, *(noise.bytes(900).hex() for _ in range(8)), "\r\n\r\nWARC/1.1\r\n" * 200]
    pages = [(i, None if i % 2 else "http://a b/", h) for i, h in enumerate(html)]
    files = warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path))
    read = warc.read_archives(files, range_bytes=range_bytes).collect()
    assert len(read) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read} == plain.archived([(i, h) for i, _, h in pages])
    assert all(bytes(r.payload) == (html[r.page_id] or "").encode() for r in read if r.record_type == "response")


def test_near_duplicates(docs, texts, none):
    want = plain.near_duplicates(list(enumerate(texts)))
    assert by_id(similarity.near_duplicates(docs), "n_shingles", "component_id") == want
    kept = similarity.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, least) in want.items() if i == least]
    assert len(kept.collect()) < len(texts) and similarity.near_duplicates(none).count() == 0


def test_a_large_group_is_dealt_out_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP_SETS", 4)
    base = prose(3, 120)
    rows = [(i, " ".join([*base[: 120 - i % 30], *prose(100 + i, i % 30)])) for i in range(60)]
    found = by_id(similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "n_shingles", "component_id")
    assert found == plain.near_duplicates(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    labels = {r.node: r.label for r in components.connected(edges).collect()}
    assert labels == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_bpe_equals_the_library_and_round_trips(docs, texts, none, byte_file):
    library = Tokenizer.from_file(byte_file)
    encoded = bpe.encode_texts(docs, byte_file)
    got = by_id(encoded, "token_ids")
    assert {i: bytes(ids) for i, ids in got.items()} == {i: plain.packed(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert by_id(bpe.decode_ids(encoded, byte_file), "decoded") == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encoding_digests(none, byte_file).count() == 0


def test_suffix_tree_scores(docs, texts, none):
    want = plain.word_frequency_scores(list(enumerate(texts)))
    rows = suffix_tree.text_scores(docs).collect()
    for r in rows:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4]) and r.score <= 0
    assert len(rows) == len(texts) and suffix_tree.text_scores(none).count() == 0


def test_contexts_help_and_their_distributions_add_up(spark):
    text = "one two three four five six seven eight"
    training = spark.createDataFrame([(text,)] * 40 + [("two one four three",)] * 5, "text string")
    levels, *_ = suffix_tree.learn(training)
    tables = [level.collect() for level in levels]
    run = {r.key % 2**64: (r.chance, None if r.shorter is None else r.shorter % 2**64) for rows in tables for r in rows}
    scale = {r.context % 2**64: r.scale for rows in tables[1:] for r in rows}

    def chance(context: int | None, word: int) -> float:
        key = word if context is None else (context << 21 | context >> 43) % 2**64 ^ word
        return run[key][0] if key in run else scale.get(context, 0.0) + chance(run[context][1], word)

    words = [r.key % 2**64 for r in tables[0]]
    assert len(tables) == suffix_tree.DEPTH + 1 and all(tables)
    for context in (r.key % 2**64 for rows in tables[:-1] for r in rows):
        assert sum(np.exp(chance(context, word)) for word in words) <= 1 + 1e-6
    scored = suffix_tree.score_texts(spark.createDataFrame([(text,)], "text string"), training).first()
    assert scored.score > scored.base_score / 3


def test_a_phrase_is_learned_however_large_the_corpus(spark):
    phrase = "one two three four five"
    training = spark.createDataFrame([(phrase,)] * 8 + [("x " * 3_000_000,)], "text string")
    scored = suffix_tree.score_texts(spark.createDataFrame([(phrase,)], "text string"), training).first()
    assert scored.n_known == 6 and scored.score > scored.base_score / 3


def test_toxicity_of_misspelt_words(spark, none):
    # Made-up stand-ins for insults, and misspellings that training never sees.
    rows = [(i, " ".join(prose(i, 60, 2000)) + (" you grolbix snarfing" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    new = [(1000 + i, " ".join(prose(900 + i, 60, 2000)) + (" you grolbixx snarfingg" if i % 2 else "")) for i in range(40)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame([r[:2] for r in rows] + new, "doc_id long, text string")
    scores = by_id(toxicity.toxicity_report(docs, labels), "score", "predicted")
    assert np.mean([scores[1000 + i][1] == i % 2 for i in range(40)]) >= 0.9
    assert scores[2000] == scores[2001] and all(0 <= s <= 1 for s, _ in scores.values())
    assert toxicity.toxicity_report(none, labels).count() == 0
    assert toxicity.toxicity_report(docs, labels.limit(0)).filter("predicted = 1").count() == 0


def test_insults_close_to_each_other_share_a_passage_wherever_they_stand():
    # Made-up stand-ins for insults.
    weights = np.zeros(toxicity.BUCKETS)
    insults = ["grolbix", "snarfing"]
    weights = np.zeros(toxicity.BUCKETS)
    weights[toxicity.word_grams(" ".join(insults).encode(), np.array([0, 16]))[0]] = 9
    filler = [f"w{k:02}" for k in range(80)]
    texts = [" ".join([*filler[:k], *insults, *filler[k:]]).encode() for k in (28, 29, 30, 59)]
    texts.append(" ".join([*filler[:29], insults[0], *filler[29:60], insults[1], *filler[60:]]).encode())
    *close, apart = toxicity.ToxicityModel(weights, -1.0).texts(b"".join(texts), np.cumsum([0, *map(len, texts)]))
    assert min(close) == pytest.approx(max(close)) and min(close) > apart + 0.05


def test_repeated_passages_are_removed_once(spark, none):
    passage = ". ".join(" ".join(prose(50 + k, 15)) for k in range(4)) + "."
    texts = ["First one here. " + passage, f"Other words.\n{passage.upper()}\nThe end é.", "short one. short one.", None, "", passage]
    docs = spark.createDataFrame([(i, t, "own", 7, None) for i, t in enumerate(texts)], DOCUMENTS)
    done = repeats.remove_repeats(docs)
    found = {r.doc_id: r for r in done.collect()}
    assert done.columns.count("removed") == 1
    assert [found[i].text for i in range(6)] == [texts[0], "Other words.\nThe end é.", texts[2], None, "", ""]
    span = found[1].removed[0]
    assert texts[1][span.first : span.end].strip() == passage.upper()
    assert repeats.remove_repeats(none).count() == 0


def test_token_files(docs, texts, none, byte_file, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    library, at, want = Tokenizer.from_file(byte_file), 0, {}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_TEXT]
        want[i] = at, len(ids), zlib.crc32(plain.packed(ids))
        at += len(ids)
    assert by_id(token_files.token_file_report(docs, byte_file), "start", "n_tokens", "ids_crc32") == want
    assert token_files.token_file_report(none, byte_file).count() == 0


def test_any_token_range_of_a_shard_can_be_read(tmp_path):
    rng = np.random.default_rng(5)
    documents = [np.tile(rng.integers(0, 50, 12), 40), np.array([2]), rng.integers(0, 50, 300)]
    path = str(tmp_path / "shard")
    with open(path, "wb") as out:
        out.write(token_files.to_shard([4, None, 9], np.concatenate(documents).astype("<u4"), np.array([len(d) for d in documents])))
    shard = token_files.Shard(path)
    assert len(shard.rules) and shard.size < sum(map(len, documents))
    for i, ids in enumerate(documents):
        for first, end in ((0, len(ids)), (len(ids) // 3, len(ids) // 2 + 1)):
            assert shard.tokens(i, first, end).tolist() == ids[first:end].tolist()


def test_languages(spark, none, piece_file):
    known = {"en": "the house is on the hill and it was built by them", "de": "das haus steht auf dem berg und wurde von ihnen gebaut", "fr": "la maison est sur la colline et elle a été construite"}
    rows = [(i, " ".join(random.Random(i).sample(known[lang].split(), 8)), lang) for i, lang in enumerate(list(known) * 30)]
    rows += [(1000, None, "en"), (1001, "12 !?", "de"), (1002, "", None), (1003, "DAS HAUS", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.predicted_languages(docs, piece_file), "lang_pred")
    assert np.mean([got[i] == lang for i, _, lang in rows[:90]]) > 0.95
    assert [got[i] for i in range(1000, 1004)] == ["und", "und", "und", "de"]
    assert language.identify(none, language.LanguageModel.learn(piece_file, {}), piece_file).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_the_language_stage_drops_only_texts_without_a_letter(spark, label):
    rows = [(0, "the house is on the hill", label), (1, None, label), (2, "12 !?", label), (3, "", label), (4, "語", label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.known_language(spark, docs, "").collect()) == [rows[0], rows[4]]


def test_all_segmentations_are_summed(piece_file):
    pieces = language.pieces(piece_file)
    chances = np.random.default_rng(2).random((len(pieces.texts), 2)) / 100
    known, word = {t: i for i, t in enumerate(pieces.texts)}, b" there"

    def total(rest: bytes) -> np.ndarray:
        return sum((chances[known[rest[:k]]] * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in known), np.zeros(2)) if rest else np.ones(2)

    assert pieces.forward(np.frombuffer(word, dtype=np.uint8)[None, :], chances)[0] == pytest.approx(total(word))


def test_suffix_tree_leaves_no_tables_of_its_making(spark, docs):
    """Only the entries and scores, which the result still reads, stay in the shared folder."""
    folder = f"{shared_dir(spark)}/llm"
    before = set(files.list_names(spark, folder))
    suffix_tree.text_scores(docs).collect()
    left = {name.rpartition("-")[0] for name in set(files.list_names(spark, folder)) - before}
    assert left == {"entries", "scores"}
