"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and encode documents.

Each stage takes the session, the documents that its predecessor kept and the folder of the input
tables. Its result is written before the next stage starts, so a lost executor costs one stage at
most and every stage plans with the real size of its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, mixing, ngram_join, token_files, toxicity
from reviewlens.session import store


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs and whole rows as ``document``, so that no other column of
    the corpus meets a name of the operator's own."""
    return docs.select(*needed, F.struct(*docs.columns).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    scored = toxicity.score_documents(packed(docs, "doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id, then text hash.

    Rows without an id come last. Of rows that agree in id and text, the one that comes first when
    written as JSON stays. Null and empty texts are in no group, so all of them are kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = packed(docs, "doc_id", "text")
    groups = ngram_join.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    settled = store(groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("settled"))
                    .agg((F.min("component_id") < F.col("doc_id")).alias("dropped"), F.count("*").alias("n"))
                    .where("dropped or n > 1"), "settled-duplicates")
    kept = rows.join(settled, key == F.col("settled"), "left_anti").select("document.*")
    repeated = settled.where("not dropped")
    if repeated.isEmpty():
        return kept
    first = (rows.join(repeated, key == F.col("settled")).groupBy("settled")
             .agg(F.min_by("document", F.to_json("document")).alias("document")))
    return kept.unionByName(first.select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    found = decontaminate.find_passages(packed(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontaminate.remove_documents(found).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight, repeated as often as the mix holds them."""
    return mixing.take_mix(packed(docs, "doc_id", "text", "source")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold."""
    return token_files.tokenize_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
