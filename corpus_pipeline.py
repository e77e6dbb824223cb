"""Turn a table of raw documents into token ids for training a language model.

``STAGES`` filter, deduplicate, strip, decontaminate and encode the documents.
Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.bpe import decode_documents, encode_documents
from panelforge.llm.decontaminate import benchmark_passages
from panelforge.llm.jobs import QUALITY_THRESHOLD, held_out
from panelforge.llm.quality import fit_quality_model, quality_score
from panelforge.llm.repeats import remove_repeats
from panelforge.llm.simhash import simhash_groups
from panelforge.plans.workspace import shared_root
from panelforge.sources.tables import TableSet

#: Bytes from which a repeated passage is cut, a little less than fifty words.
PASSAGE_BYTES = 250


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, does not reject."""
    labels = TableSet(spark, tables_dir).table("labels")
    model = fit_quality_model(docs, labels.where(~held_out("doc_id", 5, 0)))
    return docs.where(quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates; rows that repeat it count once."""
    groups = simhash_groups(docs, shingle_words=3, max_bits=2)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share or repeat; a document may end up empty."""
    stripped = f"stripped_{uuid4().hex}"
    left = remove_repeats(docs, PASSAGE_BYTES, into=stripped)
    text = F.when(F.col(f"{stripped}.n_spans") > 0, F.make_valid_utf8(F.col(f"{stripped}.kept").cast("string"))).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_passages(docs, TableSet(spark, tables_dir).table("benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written to the shared folder before the next."""
    docs, folder = TableSet(spark, tables_dir).table("documents"), f"{shared_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
