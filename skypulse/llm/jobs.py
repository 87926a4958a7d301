"""Jobs over a folder of tables: each applies one operator to a whole table and returns a digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypulse.llm import archives, contamination, hmm, licences, near_dups, neighbours, packing, pii, sharding, toxicity
from skypulse.session import read_table, work_path


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in benchmark passages, and whether they make it contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    return found.select(
        "doc_id", "passages.n_words", contamination.n_hit().alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def _remainder(column: str, parts: int) -> Column:
    """A fixed fold for each id, by the checksum of its text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, from a model of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 1
    scored = hmm.score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates on pairs of words, and whether it stands for the group."""
    groups = near_dups.group_near_dups(read_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence phrases, and the licences that these and matching notices name."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licences.find_licences(docs).select("doc_id", "licences.*")
    firsts, base = F.col("phrases.first"), F.col("phrases.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("blocks.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))


def shard_placement(spark: SparkSession, data_dir: str, n_shards: int = 64) -> DataFrame:
    """Each document's slot and shard, by its id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return sharding.place_on_shards(docs, "doc_id", [f"shard-{k:03d}" for k in range(n_shards)])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts of plain identifiers, and the spans of these and of disguised ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", F.col("personal_data").alias("spans"))
    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(pii.span_digest(plain), 256).alias("base_sha256"),
                        pii.span_digest(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a network fitted to labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_remainder("doc_id", 5) != 0)
    net = toxicity.train(docs, labels, thresholds=False)
    scored = docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(docs, net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the web archive says, after writing the archive and reading it back."""
    pages = read_table(spark, data_dir, "pages")
    packages = archives.write_archives(pages, work_path(spark, "llm", "archives", unique=True))
    records = archives.read_records(archives.list_records(packages), with_payload=False)
    kind = pages.schema["page_id"].dataType
    own = lambda name: F.expr(f"try_cast({name} as {kind.simpleString()})")
    return records.select(own("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", own("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
