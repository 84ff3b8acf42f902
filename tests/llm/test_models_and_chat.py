"""Classifiers on held-out rows, tilings, chat rendering and the pipeline, on made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from paylens.llm import chat, contamination, jobs, quality, toxicity


def sentence(rng, n=30):
    return " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))


def test_toxic_words_are_learnt_and_clean_texts_left_alone(spark):
    # "grolm" and "zarf" stand for insults in these invented texts.
    rng = random.Random(1)
    rows = [(k, f"{sentence(rng)} {rng.choice(['grolm', 'zarf'])}, {sentence(rng)}" if k % 4 == 0 else sentence(rng, 60),
             ["en", None][k % 2], int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    scores = toxicity.with_toxicity(docs.where("doc_id >= 400"), model).toPandas()
    assert ((scores.score >= 0.7) == (scores.toxic == 1)).mean() > 0.97
    odd = spark.createDataFrame([(1, None, None, "a"), (2, "", "en", "b")], "doc_id long, text string, lang string, score string")
    assert toxicity.with_toxicity(odd, model).where("score < 0.5").count() == 2
    assert toxicity.with_toxicity(odd, toxicity.fit_toxicity(docs.limit(0))).where("score < 0.5").count() == 2


def test_grades_are_ordered(spark):
    rng = random.Random(2)
    rows = [(k, [" | ".join(sentence(rng).split()), sentence(rng, 5), sentence(rng, 80) + "."][k % 3], k % 3) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    model = quality.fit_quality(docs.where("doc_id < 400"), grades=3)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    means = quality.with_quality(docs.where("doc_id >= 400"), model).groupBy("rating").agg(F.avg("expected_grade")).orderBy("rating").collect()
    assert means[0][1] + 0.3 < means[1][1] < means[2][1] - 0.3
    assert quality.with_quality(docs.select("doc_id", F.lit(None).cast("string").alias("text")), quality.fit_quality(docs.limit(0), 3)).count() == 600


def test_longest_tiles_come_first_without_overlap():
    item, text = "a b c d e f g h".split(), "e f g h x a b c d y b c d".split()
    seeds = [(i, j) for i in range(6) for j in range(11) if item[i : i + 3] == text[j : j + 3]]
    assert sorted(contamination.tiles(seeds, 3)) == [(0, 5, 4), (4, 0, 4)]


def test_reordered_passages_are_leaks(spark):
    rng = random.Random(3)
    items = [sentence(rng, 24) for _ in range(5)]
    halves = items[2].split()
    docs = [sentence(rng, 200), f"{sentence(rng)} {items[0].upper()} {sentence(rng)}", " ".join(halves[12:] + ["and"] + halves[:12]),
            " ".join(halves[:8]), None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "of the")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in contamination.find_leaks(table, bench).collect()} == {(1, 0, 1.0), (2, 2, 1.0)}
    assert {r.doc_id for r in contamination.without_leaks(table, bench).collect()} == {0, 3, 4, 5}
    assert contamination.without_leaks(table, bench.limit(0)).count() == 6


def test_every_speaker_gets_a_view(spark):
    # An invented conversation; one message tries to forge a mark.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|assistant|>"), (1, 2, "bob", "<|assistant|>"),
            (1, None, "ann", None), (2, 0, "system", "alone"), (3, 0, None, "who")]
    views = {r.perspective: r for r in chat.rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)).collect()}
    assert set(views) == {"ann", "bob"}
    bob = views["bob"]
    assert bob.dialogue == (
        "<|system|>\nbe kind<|end|>\n<|user ann|>\nhi<|end|>\n" + "<|assistant|>\n< |assistant|><|end|>\n" * 2 + "<|user ann|>\n<|end|>\n")
    assert [bob.dialogue[a:b] for a, b in bob.loss_spans] == ["< |assistant|><|end|>"] * 2


def test_views_match_plain_rendering(spark):
    # Invented turns: one long dialogue, repeated messages, and columns named like those of the result.
    rng = random.Random(7)
    rows = [(c, t // 2, rng.choice(["ann", "bob", "system"]), rng.choice(["ok", "m", "x <| y"]), 1) for c, n in ((1, 1500), (2, 9)) for t in range(n)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, perspective int").repartition(5)
    found = {(r.conv_id, r.perspective): r for r in chat.rotate_perspectives(table).collect()}
    for c in (1, 2):
        turns = sorted(((t, "" if s == "system" else s, text.replace("<|", "< |")) for k, t, s, text, _ in rows if k == c))
        for who in {s for _, s, _ in turns if s}:
            text = "".join(f"<|{'system' if not s else 'assistant' if s == who else 'user ' + s}|>\n{body}<|end|>\n" for _, s, body in turns)
            own = [f"{body}<|end|>" for _, s, body in turns if s == who]
            r = found.pop((c, who))
            assert r.dialogue == text and [r.dialogue[a:b] for a, b in r.loss_spans] == own and r.n_turns == len(turns)
    assert not found


def test_short_and_unspaced_items_leak(spark):
    # Invented items: three words, a Chinese sentence, two characters, and a Thai phrase.
    items = ["Grolm zarf vint", "春天的河水慢慢流过古老的石桥", "石桥", "แม่น้ำไหลช้า"]
    docs = ["a grolm, zarf! vint b", "grolm zarf", f"前言{items[1]}后记", "古老的石桥慢慢流过春天的河水", f"x{items[3]}y", "石 河桥"]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(table, bench).collect()}
    assert found == {(0, 0), (2, 1), (2, 2), (3, 1), (3, 2), (4, 3)}


def test_stages_accept_odd_rows_and_any_column_names(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    names = ["_known", "_random", "_toxicity", "_leaks_item", "toxicity score", "leaks an item", "known secrets"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(30)
    odd = docs.select(F.lit(10**6).cast("long").alias("doc_id"), *[F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns[1:]])
    docs = docs.union(odd.limit(1)).select("*", *[F.lit(k).alias(name) for k, name in enumerate(names)]).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.where("doc_id = 1000000 and text is null").count() == 1, name
        assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(range(len(names)))}
        assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root, folder):
    import corpus_pipeline

    path = os.path.join(data_root, folder)
    source = docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == source.columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    assert jobs.toxic_documents(spark, path).count() == source.count()
