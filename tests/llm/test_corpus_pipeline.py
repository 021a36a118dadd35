"""What each stage of the corpus pipeline removes and keeps, and the whole run."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_spans_may_end_inside_a_character(spark):
    rng = random.Random(8)
    shared = "".join(rng.choices("abcdefg ", k=450))
    texts = ["plain text", None, "x" + "é" + shared + "é" + "tail", "y" + "è" + shared + "è" + "end", shared]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    # The letters share their first byte: the span takes half of the one after the passage, none of the one before.
    assert got == {0: ("plain text", 10), 1: (None, 0), 2: ("xétail", 6), 3: ("yèend", 5)}


def test_repeats_of_over_fifty_words_go_however_short_the_words(spark):
    rng = random.Random(9)

    def passage(words, letters):
        return " ".join("".join(rng.choices("abcdefg", k=letters)) for _ in range(words))

    gone, stays = [passage(51, 1), passage(51, 5), passage(70, 4)], [passage(50, 5), passage(40, 12)]
    # Each of these two is repeated, but they follow each other only once.
    left, right = passage(30, 6), passage(30, 6)
    texts = [f"{i} {p} {i}" for i, p in enumerate([*gone, *stays] * 2)] + [f"{left} {right}", f"P {left} Q", f"R {right} S"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got == {i: f"{i}{i}" if i in (0, 1, 2, 5, 6, 7) else t for i, t in enumerate(texts)}


def _docs(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def _ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_texts_without_a_language_go(spark):
    rng = random.Random(10)
    tongues = {"aa": ["tolka", "milka", "sorka"], "bb": ["grunsch", "flinsch", "bransch"]}
    texts = [" ".join(rng.choices(words, k=20)) for words in tongues.values() for _ in range(10)] + [None, "", "12 34 !"]
    docs = _docs(spark, texts, ["aa"] * 10 + ["bb"] * 10 + ["aa", None, "bb"])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert _ids(kept) == list(range(20)) and kept.columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(11)
    first, second = ([f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(2))
    edited = [*first[:100], "edited", *first[101:]]
    docs = _docs(spark, [" ".join(t) for t in (second, first, edited, first)] + [None, None, ""])
    # The last document is delivered twice.
    kept = corpus_pipeline.one_of_each_group(spark, docs.unionByName(docs.where("doc_id = 6")), "")
    assert _ids(kept) == [0, 1, 4, 5, 6] and kept.columns == docs.columns


def test_documents_with_a_benchmark_item_go(spark, scratch):
    rng = random.Random(12)
    item, text = (" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (20, 300))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [text, f"{text} {item.upper()} {text}", None, item[:40]])
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert _ids(kept) == [0, 2, 3] and kept.columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")
def test_the_whole_run_keeps_each_document_once_and_its_pieces_exact(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "exact", "lang").collect()
    ids = [r["doc_id"] for r in rows]
    assert len(set(ids)) == len(ids) > docs.count() / 2 and all(r["exact"] for r in rows)
    assert set(ids) <= {r["doc_id"] for r in docs.select("doc_id").collect()}
