"""From raw documents to training sequences: five stages, each stored before the next one reads it.

    toxicity         drops documents that the classifier rejects
    near_duplicates  keeps one document of each group of near duplicates
    decontamination  drops documents that hold benchmark passages
    personal_data    replaces personal data by its kind
    packing          tokenises the rest and packs it into sequences

A stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypulse.llm import contamination, near_dups, packing, pii, toxicity
from skypulse.llm.storage import stored
from skypulse.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop those that score above their language's threshold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    net = toxicity.train(docs, labels, lang_col="lang")
    return toxicity.remove_toxic(docs, net)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay."""
    groups = near_dups.group_near_dups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return contamination.remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts; n_chars follows."""
    return pii.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
