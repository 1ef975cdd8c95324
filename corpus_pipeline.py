"""From raw documents to a training corpus: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before it kept, and all but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.boilerplate import remove_boilerplate
from keyflow.llm.decontaminate import find_passages
from keyflow.llm.mixing import mix_sources
from keyflow.llm.near_duplicates import group_near_duplicates
from keyflow.llm.quality import judge_quality
from keyflow.session import materialize
from keyflow.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share out of the texts; every document stays."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_passages(docs, load(spark, sf_dir, "benchmark").select("item_id", "text"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order in which training should read them."""
    return mix_sources(docs)


STAGES = [("quality rules", keep_good_texts), ("line deduplication", drop_boilerplate),
          ("near-duplicate removal", drop_near_duplicates), ("benchmark decontamination", drop_contaminated),
          ("source mixing", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
