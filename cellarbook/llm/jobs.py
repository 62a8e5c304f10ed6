"""The corpus jobs with their production parameters: each takes (spark, data_dir) and reads the tables it needs from there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cellarbook
from cellarbook.config import checkpoint_root, ship_package
from cellarbook.llm.additive import learn_quality, score_quality
from cellarbook.llm.jaccard import jaccard_join
from cellarbook.llm.licences import scan_licences
from cellarbook.llm.mixing import mix_sources
from cellarbook.llm.neighbours import nearest
from cellarbook.llm.packing import pack_documents
from cellarbook.llm.paragraphs import remove_repeated_paragraphs
from cellarbook.llm.periods import find_periodic_runs
from cellarbook.llm.pieces import count_pieces, read_vocabulary
from cellarbook.llm.quality import quality_rules
from cellarbook.llm.repeats import remove_repeats
from cellarbook.llm.signatures import search
from cellarbook.llm.toxicity import learn_toxicity, score_toxicity


def prepare(spark: SparkSession) -> None:
    """Sets up the shared checkpoint folder, where operators cut their lineage, and sends this package to the executors."""
    checkpoint_root(spark)
    ship_package(spark, cellarbook)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences declared in every document."""
    return scan_licences(_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken")) as lines:
        return count_pieces(_documents(spark, data_dir), read_vocabulary(lines))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality_rules(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of each fiftieth id."""
    return nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the paragraphs that resemble earlier ones."""
    return remove_repeated_paragraphs(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    return pack_documents(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join(_documents(spark, data_dir), percent=90, width=3)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without its repeated strings of 100 bytes, and a digest of that."""
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by hashed id, is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, data_dir)
    model = learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(_documents(spark, data_dir))


def periodic_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest one, and digests of all runs and of the words left without repeats."""
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a quarter of the labels, by hashed id, is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, data_dir)
    model = learn_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
