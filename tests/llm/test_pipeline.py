"""The pipeline from end to end on made-up documents, and odd texts that operators once mixed up."""

from __future__ import annotations

import math
import random


import corpus_pipeline
from ridership.llm import bpe, language, similarity
from ridership.llm.jobs import BYTE_VOCABULARY, PIECE_VOCABULARY, vocabulary_file

ENGLISH = "the river runs past old mills where people once made paper cloth and bread for every town nearby".split()
GERMAN = "der fluss zieht an alten mühlen vorbei wo leute früher papier tuch und brot für jede stadt machten".split()


def prose(words: list[str], seed: int, size: int = 120) -> str:
    rng = random.Random(seed)
    sentences = [" ".join(rng.choices(words, k=10)) for _ in range(size // 10)]
    return " ".join(s.capitalize() + "." for s in sentences)


def test_every_stage_takes_effect(spark, tmp_path):
    passage = prose(ENGLISH, 100, 60)
    item = " ".join(f"question{i}" for i in range(15))
    texts = {i: (prose(ENGLISH, i), "en") for i in range(20)} | {i: (prose(GERMAN, i), "de") for i in range(20, 40)}
    texts |= {
        40: (prose(GERMAN, 40), None),  # its language is filled in
        41: (None, "en"), 42: ("12 34 !!", "en"),  # no language
        43: (texts[3][0] + " Another word.", "en"),  # a near copy
        44: (f"{prose(ENGLISH, 44)} {passage}", "en"), 45: (f"{prose(ENGLISH, 45)} {passage}", "en"),
        46: (f"{item} {prose(ENGLISH, 46, 30)}", "en"),  # a benchmark item
    }
    rows = [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(41)) | {44, 45}
    assert out[40].lang == "de" and out[0].lang == "en"
    assert passage in out[44].text and passage not in out[45].text
    assert out[45].n_chars == len(out[45].text)
    decode = bpe.vocabulary(vocabulary_file(BYTE_VOCABULARY)).decode
    assert all(decode(bytes(r.token_ids)) == r.text for r in out.values())


def test_long_patterned_words_are_not_linked(spark):
    """Words of two letters in a pattern whose polynomial hashes are equal at any odd base."""
    words = ["ab", "ba"]
    rows = []
    while len(words[0]) < 4096:
        words = [words[0] + words[1], words[1] + words[0]]
        if len(words[0]) >= 1024:
            rows += [(len(rows) + i, word) for i, word in enumerate(words)]
    rows.append((len(rows), rows[0][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similarity.near_duplicates(docs).collect()}
    assert found == {i: i for i in range(len(rows) - 1)} | {len(rows) - 1: 0}


def test_scores_of_unknown_scripts_are_numbers(spark):
    pieces = vocabulary_file(PIECE_VOCABULARY)
    model = language.LanguageModel.learn(pieces, {"de": [" ".join(GERMAN * 3000)], "en": [" ".join(ENGLISH * 3000)]})
    docs = spark.createDataFrame([(0, "ก" * 700), (1, "𐍈" * 40 + " x"), (2, prose(GERMAN, 1))], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model, pieces).collect()}
    assert all(not math.isnan(score) and 0 <= score <= 1 for _, score in got.values())
    assert got[2][0] == "de"


def test_any_number_of_languages_is_learned(spark):
    rows = [(f"l{i:03}", f"only{i} word{i}") for i in range(230)] + [("l000", "only0 word0")] * 400
    sample = language.labelled_sample(spark.createDataFrame(rows, "lang string, text string"), 2)
    assert len(sample) == 230 and sample["l000"] == ["only0 word0"]
