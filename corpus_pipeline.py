"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, documents, folder of the stored tables) and returns the
documents that go on. The last stage adds the order in which they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.decontamination import drop_contaminated
from casewatch.llm.exact_duplicates import drop_exact_duplicates
from casewatch.llm.labels import fold
from casewatch.llm.mixing import mix_documents
from casewatch.llm.near_duplicates import drop_near_duplicates
from casewatch.llm.quality import fit_quality, quality_score
from casewatch.llm.queries import GOOD_QUALITY, MIX_WEIGHTS, mix_levels
from casewatch.llm.storage import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality(docs, labels, "quality", fold("doc_id", 5) != 0)
    scored = docs.select(F.struct("*").alias("document"), quality_score(model, F.col("text")).alias("score"))
    return scored.where(F.col("score") >= GOOD_QUALITY).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as the mixed corpus reads them, with epoch and place."""
    return mix_documents(docs, mix_levels(), MIX_WEIGHTS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
