"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; all but the last return them
with their own columns.  The last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duosync.llm.decontamination import without_contaminated
from duosync.llm.exact_dedup import half_of_ids, without_repeats
from duosync.llm.language_id import in_known_language, trained_on_two_thirds
from duosync.llm.near_duplicates import without_near_duplicates
from duosync.llm.packing import packed_texts
from duosync.session import cut_lineage
from duosync.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without letters and those whose language even a short text would show."""
    return in_known_language(docs, trained_on_two_thirds(docs), least_score=0.4)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_repeats(docs, half_of_ids())


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packed_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_distinct_texts),
    ("near_copies", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; every result but the last is checkpointed, so lost executors cost one stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, root)
        if name != STAGES[-1][0]:
            docs = cut_lineage(docs)
    return docs
