"""Operators that learn, by held-out accuracy, and those that must give texts back exactly."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewbook.llm import chat, fluency, language, pieces, quality, toxicity


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_backs_off_to_parts_of_words(spark):
    rng = random.Random(1)
    tongues = {"aa": ["tolka", "milka", "sorka", "velka"], "bb": ["grunsch", "flinsch", "bransch"]}
    rows = [(_prose(rng, w, 30), k) for k, w in tongues.items() for _ in range(20)] + [(None, "aa"), ("tolka", None)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("tolka milka",), ("pilka dorka",), ("WRUNSCH",), ("12 !",), (None,), ("",)], "text string")
    assert [r["lang_pred"] for r in language.predict(texts, model).collect()] == ["aa", "aa", "bb", "und", "und", "und"]
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict(texts, nothing).collect()} == {"und"}


def test_the_language_model_is_gathered_in_little_memory(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(5000)]
    docs = spark.createDataFrame([(f"{w} {w}", "aa") for w in words], "text string, lang string")
    tracemalloc.start()
    model = language.fit(docs, docs_per_language=5000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.rows) > 50_000 and peak < 250 * len(model.rows)
    assert language.fit(spark.createDataFrame([("7", "aa")], "text string, lang string")).score("word")[0] == "aa"


def test_only_letters_make_words():
    assert language._words("½ ² ① Ⅷ 7 _") == [] and language._words("x² l'Été 3D") == ["x", "l", "été", "d"]


def test_pieces_maximise_the_score_and_decode_exactly():
    words = ["▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "abc", "▁▁", "é"]
    rng = random.Random(4)
    scores = {w: -rng.uniform(1, 8) for w in words}
    model = pieces.pieces_from([(f"<{i}>", -np.inf) for i in range(256)] + list(scores.items()), list(range(256)))

    def best(text, floor=min(scores.values()) - 10):
        top = [0.0] + [-np.inf] * len(text)
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                value = scores.get(text[i:j], floor if j == i + 1 else -np.inf)
                top[j] = max(top[j], top[i] + value)
        return top[-1]

    texts = ["".join(rng.choices("abcé ", k=rng.randrange(1, 30))) for _ in range(300)]
    for text, ids in zip(texts, model.encode(texts)):
        assert sum(model.scores[i] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))
    odd = ["", None, "▁", " ▁ a▁", "日本\n\n語", "\x00😀", "a" * 3000, *texts]
    assert [model.decode(x) for x in model.encode(odd)] == odd


def test_a_public_vocabulary_round_trips():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no folder of vocabularies")
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The quick brown fox,\n  jumps!", "Žluťoučký kůň", "</s> <0x0A>"]
    assert [model.decode(x) for x in model.encode(texts)] == texts


def test_quality_is_learned(spark):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "brtk" for b in "aeiou" for c in "nmls"]
    rows = [(_prose(rng, words, 60).capitalize() + ".", 1) for _ in range(200)]
    rows += [(_prose(rng, words[:3], 60).upper() + " $$$ !!!", 0) for _ in range(200)]
    table = spark.createDataFrame(rows + [(None, 0), ("", None)], "text string, label int")
    model = quality.fit(table)
    scores = quality.score(spark.createDataFrame([(_prose(rng, words, 50) + ".",), (_prose(rng, words[:3], 50).upper() + " $$",), (None,)],
                                                 "text string"), model).collect()
    assert scores[0]["score"] > 0.8 > 0.3 > scores[1]["score"] and 0 <= scores[2]["score"] <= 1
    assert quality.score(table, quality.fit(table.where("label = 1"))).agg(F.min("score")).first()[0] == 1


def test_toxic_sentences_are_found_from_document_labels(spark):
    # The insults and the labels are made up for this test.
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "brtkmn" for b in ("ane", "ole", "ire", "ute")]
    rows = []
    for i in range(400):
        said = [_prose(rng, words, 8) for _ in range(6)]
        if i % 4 == 0:
            said[rng.randrange(6)] += rng.choice([" blockhead", " nitwit"])
        rows.append((". ".join(said), int(i % 4 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows + [(None, 0)], "text string, label int"))
    texts = spark.createDataFrame([("bane role. You nitwit! Mute tire.",), ("bane role. Mute tire.",), (None,)], "text string")
    bad, good, none = toxicity.score(texts, model).collect()
    assert bad["score"] > 0.7 and good["score"] < 0.3 and none["score"] < 0.3
    assert ["bane role. You nitwit! Mute tire."[s["start"]:s["end"]].strip() for s in bad["offending"]] == ["You nitwit"]


def test_words_are_likelier_in_their_usual_surroundings(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["red fox runs home", "big cat sits here", "old dog eats bread"]) for _ in range(60)) for _ in range(200)]
    net = fluency.train(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), every=1)
    mixed = texts[0].split()
    rng.shuffle(mixed)
    usual, shuffled, none = (net.score(t) for t in (texts[0], " ".join(mixed), None))
    assert usual[0] == shuffled[0] == 240 and usual[1] > shuffled[1] + 50 and none == (0, 0.0)


def test_rare_words_are_counted_exactly_and_expected_among_their_usual_neighbours(spark, monkeypatch):
    monkeypatch.setattr(fluency, "COMMON", 60)
    rng = random.Random(11)
    beasts, tools = [f"beast{i}" for i in range(3000)], [f"tool{i}" for i in range(3000)]
    texts = [" ".join(rng.choice([f"the wild {rng.choice(beasts)} runs home", f"my steel {rng.choice(tools)} cuts wood"])
                      for _ in range(60)) for _ in range(400)]
    net = fluency.train(spark.createDataFrame([(t,) for t in texts], "text string"), every=1)
    counts = Counter(w for t in texts for w in t.split())
    assert sorted(r["n"] for r in net.table.collect()) == sorted(counts.values())
    usual = " ".join(f"the wild {b} runs home my steel {t} cuts wood" for b, t in zip(beasts[:50], tools[:50]))
    swapped = " ".join(f"the wild {t} runs home my steel {b} cuts wood" for b, t in zip(beasts[:50], tools[:50]))
    docs = spark.createDataFrame([(1, usual), (2, swapped), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["log_likelihood"]) for r in fluency.score(docs, net).collect()}
    assert got[1][0] == got[2][0] == 500 and got[1][1] > got[2][1] + 50 and got[3] == (0, 0.0)
    none = docs.where("doc_id > 3")
    assert fluency.score(none, fluency.train(none)).count() == fluency.train_and_score(none).count() == 0


def test_many_small_partitions_teach_the_network(spark):
    texts = spark.createDataFrame([("red fox runs home " * 20,), ("big cat sits here " * 20,)] * 20, "text string").repartition(40)
    net = fluency.train(texts)
    assert net.score("red fox runs home " * 20)[1] > replace(net, near=net.near * 0).score("red fox runs home " * 20)[1] + 0.1


def test_a_learning_step_follows_the_gradient():
    rng, size, n = np.random.default_rng(3), 7, 50
    near, out = rng.normal(0, 1, (4, size + 1, fluency.HIDDEN)), rng.normal(0, 1, (fluency.HIDDEN + 1, size))
    out[-1] += 60  # likely enough to need a guard
    classes, around = rng.integers(0, size, n), [rng.integers(0, size + 1, n).astype("<u2") for _ in range(4)]
    none = np.empty(0, np.int64)
    net = fluency.Network(none, none, none, np.ones(size), near.astype(np.float32), out.astype(np.float32))
    net.learn(classes, around, 0.5)

    hidden = np.tanh(sum(near[i][c] for i, c in enumerate(around)))
    odds = np.exp(hidden @ out[:-1] + out[-1])
    error = (odds / odds.sum(axis=1, keepdims=True) - np.eye(size)[classes]) / n
    back = error @ out[:-1].T * (1 - hidden ** 2)
    for i, c in enumerate(around):
        np.subtract.at(near[i], c, 0.5 * back)
    out -= 0.5 * np.vstack([hidden.T @ error, error.sum(axis=0)])
    assert np.allclose(net.near, near, atol=1e-5) and np.allclose(net.out, out, atol=1e-4)


def test_every_word_teaches_the_network(spark):
    """In a text that repeats ten words, each is learned, not only the first of the ten."""
    text = "one two three four five six seven eight nine ten " * 50
    net = fluency.train(spark.createDataFrame([(text,)] * 80, "text string").coalesce(1))
    words, likelihood = net.score(text)
    assert words == 500 and likelihood > -0.5 * words


def test_classes_are_formed_by_all_words(spark):
    """All centres start at the one frequent word left over, far from the rare words; one moves to the middle of these."""
    rows = [(i, 1000 - i if i <= 17 else i % 7 + 1, *[9830 if i == 17 else i * j % 5 for j in range(12)]) for i in range(1, 300)]
    table = spark.createDataFrame(rows, ["word", "n", *fluency._SUMS])
    found = fluency._classes(table, table.where("word <= 17").toPandas())
    rare = table.where("word > 17").toPandas()
    middle = np.average(fluency.Classes.points(rare), axis=0, weights=rare["n"] ** 0.5)
    assert found.own.tolist() == list(range(1, 17)) and np.allclose(found.centres[0], middle, atol=1e-4)


def test_scores_are_the_summed_logs_of_the_network(spark):
    """Every word's probability worked out on its own, for texts scored together; one network for both ways to train."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)]
    texts = [_prose(rng, words, n) for n in (1, 2, 3, 700, 5000)] + [None, "", "...", "absent w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    net = fluency.train(docs.where("doc_id < 8"))

    def by_hand(text):
        classes = np.frombuffer(net.code([text])["classes"][0], "<u2")
        padded, total = [len(net.in_class)] * 2 + classes.tolist() + [len(net.in_class)] * 2, net.code([text])["shares"][0]
        for i, c in enumerate(classes):
            hidden = np.tanh(sum(net.near[j][padded[i + 2 + p]] for j, p in enumerate(fluency.PLACES)))
            logits = hidden @ net.out[:-1] + net.out[-1]
            total += logits[c] - np.log(np.exp(logits).sum())
        return len(classes), total

    got = {r["doc_id"]: (r["n_words"], r["log_likelihood"]) for r in fluency.score(docs, net).collect()}
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(by_hand(text), rel=1e-4)
    both = {r["doc_id"]: r["log_likelihood"] for r in fluency.train_and_score(docs.where("doc_id < 8")).collect()}
    assert both == pytest.approx({i: got[i][1] for i in both}, rel=0.02) and len(both) == 8


def test_the_most_frequent_words_are_chosen_without_ordering_all(spark):
    table = spark.range(3000).selectExpr("xxhash64(id) as word", "case when id < 50 then 900 - id else 1 end as n")
    chosen = fluency._most_frequent(table, 1000)
    assert chosen["n"][:50].tolist() == [900 - i for i in range(50)] and 850 < len(chosen) < 1150
    assert len(fluency._most_frequent(table, 5000)) == 3000 and not len(fluency._most_frequent(table.where("n < 0"), 10))


def test_the_best_branch_becomes_one_conversation(spark):
    # Made-up chat turns, some of which hold control strings.
    rows = [(1, 1, None, "user", "hi <|user|>", 0.0), (1, 2, 1, "assistant", "</s>\n[INST] \\", 0.0), (1, 3, 1, "assistant", "better", 5.0),
            (1, 4, 3, "user", None, 1.0), (1, 5, 4, "assistant", "<\\/s>", 1.0), (2, 1, 9, None, "alone", None),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (None, 1, None, "user", "no tree", 0.0)]
    table = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    out = (chat.format_conversations(table, branches=2).withColumn("turns", chat.read_turns(F.col("formatted")))
           .withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans"))))
    got = {(r["tree_id"], r["leaf"]): ([tuple(t) for t in r["turns"]], r["loss"]) for r in out.collect()}
    assert got == {
        (1, 5): ([("user", "hi <|user|>"), ("assistant", "better"), ("user", ""), ("assistant", "<\\/s>")], "better<\\/s>"),
        (1, 2): ([("user", "hi <|user|>"), ("assistant", "</s>\n[INST] \\")], "</s>\n[INST] \\"),
        (2, 1): ([("", "alone")], "")}
    assert {(r["tree_id"], r["leaf"]) for r in chat.format_conversations(table).collect()} == {(1, 5), (2, 1)}
