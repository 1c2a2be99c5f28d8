"""Training-data jobs over a folder of tables: each reads its table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe
from ledgerlens.llm.decontaminate import benchmark_matches
from ledgerlens.llm.language_model import text_scores
from ledgerlens.llm.quality_classifier import fit_quality, quality_scores
from ledgerlens.llm.quality_rules import apply_rules
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.token_alignment import align_documents
from ledgerlens.llm.token_table import id_checksums, write_token_table
from ledgerlens.llm.url_filter import judge_urls
from ledgerlens.session import job_dir

#: From this score on, a document counts as good.
GOOD_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents")
    return bpe.encode_decode(docs, tokenizer_file("byte_bpe_50k.json"), texts=False)


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token table; return each one's place, size and checksum, as read back."""
    path = job_dir(spark, "token_table")
    write_token_table(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return id_checksums(spark, path)


def _remainder(n: int) -> Column:
    """A fixed pseudo-random number below ``n`` for each ``doc_id``, to split documents into parts."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").withColumnRenamed("quality", "label")
    scores = quality_scores(docs, fit_quality(docs, labels, _remainder(4) != 2))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", good.alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its place."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    scores = text_scores(_table(spark, tables_dir, "documents"), _remainder(5) != 1)
    return scores.withColumn("held_out", _remainder(5) == 1)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of every document, and whether the rules keep it."""
    return apply_rules(_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and places."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    digest = F.sha2("sure", 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual each pair of ids is."""
    paths = (tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return align_documents(_table(spark, tables_dir, "documents"), *paths)


#: Crawl list: verdict, host and path. The longest entry that names a page counts.
CRAWL_LIST = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every crawled page, by its URL."""
    return judge_urls(_table(spark, tables_dir, "pages"), CRAWL_LIST)
