"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns a DataFrame; all but the last keep the
columns of the documents. :func:`run` writes every stage's result as Parquet
in the shared checkpoint folder and hands the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.mixing import mixed_documents
from scrubline.llm.near_dedup import without_near_duplicates
from scrubline.llm.packing import pack_documents
from scrubline.llm.quality import keep_good
from scrubline.llm.queries import table, tokenizer_file
from scrubline.llm.sanitise import sanitised
from scrubline.llm.storage import written


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    trusted = table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return keep_good(docs, trusted)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, linked from 80% shared five-word shingles on."""
    return without_near_duplicates(docs, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and what reveals it generalised."""
    return sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in its order."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
