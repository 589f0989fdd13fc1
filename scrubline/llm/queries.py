"""Corpus jobs over one table folder, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.ball_tree import highest_products
from scrubline.llm.html_text import main_text
from scrubline.llm.lexical_search import best_documents
from scrubline.llm.licences import full_texts, known_licences, licence_matches
from scrubline.llm.mixing import fair_mix
from scrubline.llm.near_dedup import near_duplicates
from scrubline.llm.packing import pack_documents
from scrubline.llm.pieces import decode_documents, encode_documents
from scrubline.llm.resampling import resample
from scrubline.llm.rotated_codes import nearest_neighbours
from scrubline.llm.sanitise import KINDS, PATTERNS, personal_data
from scrubline.llm.storage import scratch_path
from scrubline.llm.vectors import usable
from scrubline.llm.warc import read_archives, write_archives


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component, set size and keep flag of every document, linked at 85% shared five-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, by source weight."""
    mix = fair_mix(table(spark, base_dir, "documents"), carry=["doc_id"])
    return mix.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return pathlib.Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048."""
    digest = F.crc32("ids").alias("ids_crc32")
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_file(), keep=digest)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found by pattern."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
        return F.array_join(named, ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)
    ]
    return personal_data(table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as it is read back from the WARC archives that it was written to."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, base_dir, "pages"), path)
    return read_archives(spark, path, keep_payload=False).drop("url", "payload")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def highest_scoring_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth embedding, on components in 64ths."""
    whole = F.transform("embedding", lambda x: F.when(usable(F.array(x)), F.floor(x.cast("double") * 64)).cast("double"))
    vectors = table(spark, base_dir, "embeddings").select("vec_id", whole.alias("embedding"))
    return highest_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in the documents, by line."""
    return licence_matches(table(spark, base_dir, "documents"), known_licences(spark, full_texts(spark)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(table(spark, base_dir, "pages"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of every document for texts like the benchmark's, and the rank of the twentieth that is drawn."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def best_documents_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best by its terms."""
    return best_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model; by default the byte-fallback vocabulary in the folder TOKENIZER_DIR."""
    return pathlib.Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def documents_in_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text that they decode to."""
    model = piece_model()
    decoded = decode_documents(encode_documents(table(spark, base_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
