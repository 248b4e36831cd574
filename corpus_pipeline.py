"""From raw documents to packed training sequences.

Junk texts go, one document of each group of near copies stays, passages that
occur more than once are cut out, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.packing import packed_documents
from sluice.llm.passages import cut_rows
from sluice.llm.quality import sound_documents
from sluice.llm.similarity import similar_groups
from sluice.llm.storage import new_folder, stored
from sluice.llm.tokens import vocabulary_path
from sluice.operators.membership import rows_with, rows_without
from sluice.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, unchanged."""
    return sound_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word n-grams, directly or through
    others, the one with the smallest id stays; one row of it, if it is repeated.

    Rows are told apart by a hash of id and text, so ids may be repeated or null.  A row
    with a null id stays only if its whole group has none."""
    key = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    rows = docs.select(key.alias("key"), F.col("doc_id").alias("id")).groupBy("key", "id").agg(F.count(F.lit(1)).alias("copies"))
    folder = new_folder(spark, "near-copies")
    members = stored(rows.join(groups.distinct(), "key"), folder, "members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first")).select("first.key")
    once = members.where("copies = 1").join(first, "key", "left_semi").select("key")
    others = stored(members.select("key").join(once, "key", "left_anti"), folder, "others")
    beside = docs.select(F.struct("*").alias("row"), key.alias("key"))
    repeated = stored(members.where("copies > 1").join(first, "key", "left_semi").select("key"), folder, "repeated")
    return rows_without(beside, others, ["key"]).unionByName(
        rows_with(beside, repeated, ["key"]).dropDuplicates(["key"])).select("row.*")


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur again.

    A text that loses a passage has its other words joined by one blank; all
    other texts stay as they are.  ``n_chars``, where there is one, follows."""
    cut = cut_rows(docs, [c for c in docs.columns if c != "text"])
    values = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in values:
        values["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(
            values["n_chars"])
    return cut.select(*[values[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_junk),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents, each to what the one before it wrote."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
