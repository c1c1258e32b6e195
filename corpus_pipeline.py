"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the stage before kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.decontamination import find_contamination
from dailywx.llm.near_duplicates import first_row, group_near_duplicates
from dailywx.llm.packing import pack_documents, ranks_path
from dailywx.llm.personal_data import mask_personal_data
from dailywx.llm.quality_rules import judge_quality
from dailywx.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs, verdict="_quality").filter("_quality.kept").drop("_quality")


def same_document(docs: DataFrame, doc_id: Column, text_hash: Column) -> Column:
    """Whether a row of ``docs`` has this id, which may be NULL, and this text."""
    return docs["doc_id"].eqNullSafe(doc_id) & (F.xxhash64(docs["text"]) == text_hash)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all documents that
    are in no group. Ids may be missing or repeat."""
    groups = written(group_near_duplicates(docs).select("doc_id", "text_hash", "group_id"), "near-duplicate-groups")
    chosen = groups.filter("group_id is not null").groupBy("group_id").agg(F.min(first_row()).alias("first"))
    alone = groups.filter("group_id is null").select("doc_id", "text_hash").distinct()
    # Rows equal in id and text all match their group's first one.
    one = docs.join(chosen, same_document(docs, chosen["first.doc_id"], chosen["first.text_hash"])).dropDuplicates(["group_id"])
    rest = docs.join(alone, same_document(docs, alone["doc_id"], alone["text_hash"]), "left_semi")
    return one.select(docs.columns).unionByName(rest)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark texts."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark).filter("contaminated").select("doc_id", "text_hash").distinct()
    found = found.withColumnRenamed("doc_id", "found_id")
    return docs.join(found, same_document(docs, found["found_id"], found["text_hash"]), "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, ranks_path())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
