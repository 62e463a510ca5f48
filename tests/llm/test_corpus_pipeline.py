"""The corpus pipeline and its stages on small tables made up for these tests, with repeated and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duosync.llm.decontamination import mark_contaminated, without_contaminated
from duosync.llm.exact_dedup import half_of_ids, without_repeats
from duosync.llm.near_duplicates import mark_near_duplicates, without_near_duplicates
from duosync.llm.packing import packed_texts

# The columns beside those of a document clash with names the stages use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, text_hash long, keep_id long"


def story(seed, n=80, ending=""):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeiounrst") for _ in range(draw.randint(2, 8))) + ending for _ in range(n))


def table(spark, rows, lang=None):
    return spark.createDataFrame([(i, t, lang, "s", 1, 2, 3) for i, t in rows], SCHEMA).repartition(3)


def texts_of(df):
    return sorted((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_one_row_per_text_whatever_its_id(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (9, "a"), (9, "a"), (3, None), (2, "")]
    kept = without_repeats(table(spark, rows), half_of_ids())
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert texts_of(kept.fillna("")) == [(3, ""), (5, "b"), (9, "a")]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    near = story(1).split()
    near[40] = "changed"
    docs = table(spark, [(1, story(1)), (1, story(2)), (2, " ".join(near)), (3, None), (3, None)])
    kept = [t for _, t in texts_of(without_near_duplicates(docs, 5, 80).fillna(""))]
    assert len(kept) == 4 and kept.count("") == 2 and story(2) in kept
    items = spark.createDataFrame([("q-1", story(2)), ("q-2", None)], "item_id string, text string")
    assert story(2) not in [t for _, t in texts_of(without_contaminated(docs, items).fillna(""))]
    assert without_contaminated(docs, items).count() == 4 and without_contaminated(docs, items.limit(0)).count() == 5
    assert mark_contaminated(docs, items).where("contaminated").first().n_items == 1


def test_pieces_join_to_each_row_once(spark):
    rows = [(1, story(1)), (1, story(1)), (1, story(2)), (2, None), (3, "x" * 300)]
    pieces = packed_texts(table(spark, rows), length=100).collect()
    assert sorted("".join(p.text for p in pieces)) == sorted("".join(t or "" for _, t in rows))
    assert packed_texts(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("percent, sketches", [(10, True), (50, True), (80, False), (100, True)])
def test_any_limit_finds_every_link(spark, percent, sketches):
    draw, base = random.Random(4), story(7, 40).split()
    texts = []
    for _ in range(40):
        words = list(base)
        for k in range(draw.choice([0, 1, 2, 4, 9, 20])):
            words[draw.randrange(40)] = f"w{draw.randrange(999)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 2]) for k in range(39)} for t in texts]
    component = list(range(40))
    for a in range(40):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((component[a], component[b]))
                component = [one if c == other else c for c in component]
    got = mark_near_duplicates(table(spark, enumerate(texts)), 2, percent, sketches).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_the_whole_pipeline(spark, tmp_path):
    item = story(99, 30)
    rows = [(i, story(i)) for i in range(12)] + [(20, story(0)), (21, story(0) + " end"), (22, item), (23, "123 456"), (0, story(0)), (24, None)]
    for lang in ("xx", None):
        root = f"{tmp_path}/{lang}"
        table(spark, rows, lang).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        pieces = corpus_pipeline.run(spark, root).groupBy("doc_id").agg(F.concat_ws("", F.sort_array(F.collect_list("text"))).alias("text"))
        kept = [t for _, t in texts_of(pieces)]
        # Of story 0 and its copies one stays.  Without labels nothing is dropped for its language.
        assert sorted(t for t in kept if t in {story(i) for i in range(1, 12)}) == sorted(story(i) for i in range(1, 12))
        assert sum(t.startswith(story(0)) for t in kept) == 1 and item not in kept
        assert ("123 456" in kept, "" in kept) == ((False, False) if lang else (True, True))
