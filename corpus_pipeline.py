"""The corpus pipeline: from raw documents to packed training sequences.

`run` applies the stages to the `documents` table in turn; each stage's result
is written as Parquet in the shared checkpoint folder and read back for the
next, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.config import checkpoint_root
from cellarbook.llm.jaccard import jaccard_join
from cellarbook.llm.jobs import prepare, tokenizer_file
from cellarbook.llm.mixing import mix_sources, repeat_documents
from cellarbook.llm.packing import pack_documents
from cellarbook.llm.quality import quality_rules
from cellarbook.llm.repeats import remove_repeats
from cellarbook.llm.tables import written


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its id, so that its names clash with no other."""
    return docs.select("doc_id", F.struct("*").alias("row"))


def _without_id(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is null")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """The documents with one row for every id; only repeated ids are shuffled."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").transform(written)
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts have no words and go.  Repeated rows are judged alike;
    rows without an id cannot be told apart and stay.
    """
    prepare(spark)
    good = quality_rules(docs).where("kept").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns).unionByName(_without_id(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies.

    Null and empty texts are like no other and stay.  Of rows with the same id
    one stays; rows without an id all do.
    """
    prepare(spark)
    docs = _one_row_each(docs)
    first = jaccard_join(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).unionByName(_without_id(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long strings that an earlier one holds; those of which nothing is left go.

    So null and empty texts go.  Of rows with the same id one takes part; rows
    without an id stay as they are, and nothing is compared with them.
    """
    prepare(spark)
    docs = _one_row_each(docs)
    kept = remove_repeats(docs.where("doc_id is not null"), whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("left"))
    left = kept.where(F.btrim("left", F.lit(" \t\n\x0b\f\r")) != "")
    changed = {"text": F.col("left"), "n_chars": F.char_length("left")}
    columns = [changed.get(name, F.col("row")[name]).cast(kind).alias(name) for name, kind in docs.dtypes]
    return _packed(docs).join(left, "doc_id").select(*columns).unionByName(_without_id(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Null and empty texts, repeated rows and rows without an id are taken as
    often as the mix says for their source.
    """
    prepare(spark)
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096 tokens.

    A null or empty text is its end mark alone; repeated rows and rows without
    an id are packed each.
    """
    prepare(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near-copy removal", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the `documents` table."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/pipeline-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
