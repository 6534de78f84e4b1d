"""Operators over whole tables, against brute-force versions on made-up rows."""

import collections
import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from litcrawl.llm import jobs, language, mixing, quality, shards, shingle_join, url_lists, version_sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(seed=5, groups=60):
    """Made-up texts of 0 to 80 words with slightly edited copies."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(groups):
        base = [rng.choice(words) for _ in range(rng.choice([0, 1, 3, 5, 7, 8, 9, 10, 12, 16, 20, 40, 80]))]
        for _ in range(rng.randint(1, 6)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                text[rng.randrange(len(text) + 1):][:1] = []
                text.insert(rng.randrange(len(text) + 1), rng.choice(words).upper())
            rows.append((3 * len(rows) + 7, " ".join(text) if rng.random() > 0.03 else None))
    return rows


def components_by_hand(rows):
    sets = {}
    for doc_id, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.mark.parametrize("block", [4096, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "PIVOTS", min(block // 2, 64))
    rows = near_copies()
    found = shingle_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components_by_hand(rows)


def test_first_comparison_deals_few_bytes_to_any_number_of_buckets():
    words = [f"w{i}" for i in range(20000)]
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(words[i:i + 204]) for i in range(0, 19600, 200)])], names=["text"])
    none = np.zeros(0, dtype=np.uint64)
    for buckets in (8, 5000):
        dealt = [row for batch in shingle_join._deal_heads(none, buckets)([texts]) for row in batch["heads"].to_pylist()]
        assert sum(map(len, dealt)) == 98 * 63 * 12  # of 200 shingles each


def test_texts_without_a_partner_are_left_out_early(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(60))) for i in range(200)]
    rows += [(1000 + i, text + " end") for i, text in rows[:20]]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    described = shingle_join.map_batches(documents, shingle_join._describe, "doc_id long, class long, n_shingles long, common array<long>")
    kept = shingle_join._with_shared_heads(documents, described, np.zeros(0, dtype=np.uint64), 12000)
    assert kept.count() == 40


def test_near_copies_answer_for_few_shingles():
    words = [f"w{i}" for i in range(5000)]
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(words), " ".join(words[:-1])])], names=["text"])
    classes, _ = shingle_join._distinct(texts)
    none, every = np.zeros(0, dtype=np.uint64), np.full(1 << 12, 255, dtype=np.uint8)
    described = next(shingle_join._describe(iter([pa.record_batch({"doc_id": [1, 2], "text": texts["text"]})])))

    def answers(dealt):
        return [row for batch in dealt for i in range(len(batch))
                for row in shingle_join._count_heads(500)(pa.table(batch.slice(i, 1).to_pydict())).to_pylist()]

    few = answers(shingle_join._deal_smallest(none, 500)([described.select(["class", "smallest"])]))
    assert len(classes) == 2 and 4 <= len(few) <= 16
    assert len(answers(shingle_join._deal_heads(none, 500)([texts]))) > 900
    assert not answers(shingle_join._deal_heads(none, 500, every)([texts]))


def test_filter_of_classes_follows_their_number(spark):
    classes = [-(2**63), -5, 3, 2**40 + 7, 2**63 - 1]
    size = shingle_join._filter_bits(len(classes))
    bits = np.unpackbits(shingle_join._class_filter(spark.createDataFrame([(c,) for c in classes], "class long"), size), bitorder="little")
    assert len(bits) == size == 1 << 15 and np.flatnonzero(bits).tolist() == sorted({c % size for c in classes})
    assert shingle_join._filter_bits(10**7) == 1 << 27 == shingle_join._filter_bits(10**9)


def test_enumeration_stops_where_it_costs_more():
    assert shingle_join.size_boundary({1: (10, 5)}) == 0
    assert shingle_join.size_boundary({1: (10, 100), 2: (10, 100), 3: (10, 5)}) == 2


def paragraphs(text):
    return set(re.findall(version_sketch.PARAGRAPH, text))


def test_sketches_recover_all_differences(spark):
    rng = random.Random(2)
    texts = ["", "one line", "one line\nand another"] + [
        "\n".join(f"line {rng.randrange(300)}" for _ in range(rng.randint(1, 200))) for _ in range(40)]
    pairs = [(i, "p", a, rng.choice(texts)) for i, a in enumerate(texts)]
    made = spark.createDataFrame(pairs, "key long, part string, a string, b string").select(
        "key", "part", version_sketch.paragraph_digests("a").alias("left"), version_sketch.paragraph_digests("b").alias("right"))
    sides = collections.Counter((r.key, r.side) for r in version_sketch.differences(made).collect())
    like = {r.key: r.likeness for r in version_sketch.likeness(made).collect()}
    for key, _, a, b in pairs:
        a, b = paragraphs(a), paragraphs(b)
        assert (sides[key, 1], sides[key, -1]) == (len(a - b), len(b - a))
        assert like[key] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_equal_texts_have_equal_fingerprints(spark):
    made = spark.createDataFrame([("a\nb",), ("b\na",), ("a\nc",), (None,), ("",)], "text string")
    prints = [r[0] for r in made.select(version_sketch.paragraph_digests("text").alias("d"))
              .select(version_sketch.fingerprint("d")).collect()]
    assert prints[0] == prints[1] != prints[2] and prints[3] == prints[4]


def test_texts_move_once_to_find_the_next_document(spark):
    made = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        followed = version_sketch.with_next(made)
        followed.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = followed._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan and "ReusedExchange" in plan and "copy" not in "".join(
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_texts_are_dealt_by_their_amount(spark, monkeypatch):
    monkeypatch.setattr(version_sketch, "PART_CHARS", 40)
    made = spark.createDataFrame([(i, "eight ch") for i in range(100)], "doc_id long, text string")
    followed = version_sketch.with_next(made)
    assert followed.count() == 100
    assert ", 20), REPARTITION_BY_NUM" in followed._jdf.queryExecution().executedPlan().toString()


def test_versions_of_odd_documents(spark, scratch):
    rng = random.Random(5)
    long = ["\n".join(f"line {rng.randrange(60)}" for _ in range(n)) for n in (3, 40, 80)]
    rows = [(4, "a\nb\nc\nd"), (2, long[0]), (2, long[0]), (2, long[0]), (2, "other"), (None, long[1]), (None, None), (7, ""),
            (8, None), (9, long[2]), (9, long[1]), (11, "äöü😀" * 9)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = collections.Counter((r.doc_id, r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9))
                                for r in jobs.version_fingerprints(spark, scratch).collect())

    def like(a, b):
        a, b = paragraphs(a), paragraphs(b)
        return round(len(a & b) / len(a | b), 9) if a | b else 1.0

    # Texts with equal ids may follow each other in any order, copies in a row.
    def wanted(order):
        for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
            cut = len(text) // 4
            edited = text[:len(text) - cut] + after[:cut]
            yield doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), like(text, edited), like(text, after)

    nulls, twos, nines = ([(d, t or "") for d, t in rows if d == doc] for doc in (None, 2, 9))
    rest = {d: [(d, t or "")] for d, t in rows}
    orders = [collections.Counter(wanted([*a, *b, *rest[4], *rest[7], *rest[8], *c, *rest[11]]))
              for a in (nulls, nulls[::-1]) for b in (twos, twos[::-1]) for c in (nines, nines[::-1])]
    assert found in orders


def test_captures_meet_the_entries_of_their_time(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 12)]
    entries = spark.createDataFrame(
        [("ads", "Bad.example", True, day[2]), ("ads", "bad.example", False, day[5]), ("ads", "bad.example", True, day[8]),
         ("spam", "sub.bad.example", True, day[3]), ("spam", None, True, day[3]), ("ads", "[2001:db8::1]", True, day[1])],
        "list string, host string, listed boolean, changed_at timestamp")
    cases = [("http://bad.example/x", day[1], []), ("http://bad.example/x", day[2], ["ads"]),
             ("//u@SUB.bad.example:80/", day[4], ["ads", "spam"]), ("http://bad.example./", day[5], []),
             ("https://notbad.example/", day[4], []), ("https://a.bad.example?q", day[9], ["ads"]),
             (None, day[4], []), ("http://[2001:db8::1]/a", day[4], ["ads"]), ("http://[2001:DB8::1]:80", day[4], ["ads"]),
             ("http://[2001:db9::2]:80/b", day[4], []), (" http://bad.example/x", day[4], ["ads"]), ("http://bad.example/", None, []), ("no url", day[4], [])]
    captures = spark.createDataFrame([(i, u, t, True) for i, (u, t, _) in enumerate(cases)],
                                     "id int, url string, fetched_at timestamp, allowed boolean")
    found = {r.id: (r.matched_lists, r.allowed) for r in url_lists.filter_captures(captures, entries).collect()}
    assert found == {i: (lists, not lists) for i, (_, _, lists) in enumerate(cases)}


def test_a_further_shard_only_takes(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("old"))
    placed = shards.assign_shards(rows, "doc_id", [1.0, 1.0, 2.0]).withColumn(
        "grown", shards.rendezvous_shard("doc_id", [1.0, 1.0, 2.0, 1.0])).toPandas()
    for _, of in placed.groupby("shard"):
        assert sorted(of.slot) == list(range(len(of)))
    assert set(placed.grown[placed.grown != placed["shard"]]) == {3}
    assert abs((placed["shard"] == 2).mean() - 0.5) < 0.05
    assert shards.assign_shards(rows.limit(0), "doc_id", [1.0]).count() == 0


def test_apportionment():
    # The votes of a common textbook example, whose Sainte-Laguë seats are known.
    assert mixing.sainte_lague([53000, 24000, 23000], [7] * 3, 7) == [3, 2, 2]
    assert mixing.sainte_lague([53000, 24000, 23000], [2, 9, 9], 7) == [2, 3, 2]
    assert mixing.target_words({"a": 100, "b": 100}, {"a": 5.0, "b": 1.0}, 1.5) == {"a": 200.0, "b": 100.0}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)) if i % 50 else None, f"s{i % 5}" if i % 3 else None) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(documents, blocks=4096).toPandas()
    assert len(mix) == 900 and (mix.taken <= 2 * mix["size"]).all()
    for _, of in mix.groupby("source", dropna=False):
        assert of.taken.sum() == pytest.approx(of.target.iloc[0], rel=0.01)
    texts = mixing.mixed_documents(documents, blocks=4096)
    assert texts.schema == documents.schema
    assert sum(len(r.text.split()) for r in texts.collect()) == mix.taken.sum()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_tiny_sources_meet_their_targets_beside_a_huge_one(spark):
    sizes = {"huge": 60000, "small": 700, "tiny": 20}
    rows = [(i, " ".join(["w"] * (size // 20)), source) for source, size in sizes.items() for i in range(20)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), blocks=16).toPandas()
    for _, of in mix.groupby("source"):
        assert abs(of.taken.sum() - of.target.iloc[0]) <= 1


def test_sources_of_any_size_give_the_words_wanted():
    for size, wanted in ((5 * 10**9, 7 * 10**9 + 1), (5 * 10**9, 3), (5000, 9999), (65, 64), (1, 2), (0, 0)):
        starts, copies = mixing.taken_stretches(size, wanted, 4096, 16, 2, [0, 0])
        assert (np.diff([*starts, size]) * copies).sum() == wanted and (copies <= 2).all()
    assert mixing.sainte_lague([1.5] * 5000, [2] * 5000, 7500).count(1) == 2500


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    guessed = jobs.predict_language(spark, folder).where("held_out").join(documents, "doc_id").toPandas()
    assert (guessed["lang_pred"] == guessed["lang"]).mean() > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.score_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.9


def test_texts_in_no_known_language_are_dropped(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 3 == 0
    # Made-up texts: typing at random, and a language that no document has.
    strange = spark.createDataFrame([(-1, "asdf qwer zxcv"), (-2, "Litwo ojczyzno moja ty jestes jak zdrowie"), (-3, "12 !")],
                                    "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    mixed = documents.withColumn("lang", F.when(~held_out, F.col("lang"))).unionByName(strange)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, mixed, folder).select("doc_id").collect()}
    clean = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").where(held_out)
    assert {r.doc_id for r in clean.collect()} <= kept and not kept & {-1, -2, -3}
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, strange, folder).collect()} == {-1, -2}


def test_models_of_odd_tables(spark):
    rows = [(1, "the cat", "en", 1), (2, None, None, None), (3, "123 !", "en", 0), (4, "", "de", 1), (4, "", "de", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    model = language.train(documents)
    found = {r.doc_id: r.lang_pred for r in language.identify(documents, model).collect()}
    assert found[1] == "en" and found[2] == found[3] == found[4] == "und"
    nothing = language.train(documents.limit(0))
    assert {r.lang_pred for r in language.identify(documents, nothing).collect()} == {"und"}
    none = documents.limit(0)
    for texts, labels in ((documents, documents), (none, none), (none, documents), (documents, documents.where("quality = 1"))):
        scores = [r.score for r in quality.score(documents, quality.train(texts, labels)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_many_languages_have_a_limit_of_their_own(spark):
    rng = random.Random(8)
    # Made-up languages: words of letters that each draws with its own odds.
    odds = [[rng.random() ** 3 for _ in range(26)] for _ in range(9)]
    letters = "abcdefghijklmnopqrstuvwxyz"

    def write(weights):
        return " ".join("".join(rng.choices(letters, weights, k=rng.randint(3, 9))) for _ in range(30))

    known = [(i, write(odds[i % 8]), f"l{i % 8}") for i in range(640)]
    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"), find_worst_fit=True)
    fresh = [(i, write(odds[i % 8]), f"l{i % 8}") for i in range(160)]
    found = language.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model, worst_fit=model.worst_fit)
    assert found.where("lang = lang_pred").count() > 150 and found.where("lang_pred = 'und'").count() <= 2


def test_stages_count_rows_not_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (None, text), (None, "another text that is alone"), (2, None), (2, None), (3, text + " end")]
    documents = spark.createDataFrame([(*r, f"s{i % 2}", len(r[1] or "")) for i, r in enumerate(rows)],
                                      "doc_id long, text string, source string, n_chars int")
    kept = shingle_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.text or "" for r in kept.collect())[:3] == ["", "", "another text that is alone"] and kept.count() == 4
    wanted = mixing.mix_sources(documents.withColumn("doc_id", F.monotonically_increasing_id())).agg(F.sum("taken")).first()[0]
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(documents).collect()) == wanted


def test_all_stages_of_the_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert 0 < len({r.doc_id for r in tokens.select("doc_id").collect()} & ids) < len(ids)
    assert tokens.where("n_tokens < 1 OR octet_length(ids) != 4 * n_tokens").count() == 0
