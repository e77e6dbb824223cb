"""Corpus operators applied to whole input tables, one job (spark, tables_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.alignment import align_tokens, alignment_scores, link_frequencies
from panelforge.llm.bpe import decode_documents, encode_documents
from panelforge.llm.common import pinned
from panelforge.llm.decontaminate import benchmark_passages
from panelforge.llm.jaccard import jaccard_groups
from panelforge.llm.language_model import score_texts
from panelforge.llm.licenses import scan_licenses
from panelforge.llm.neighbours import nearest_vectors
from panelforge.llm.quality import fit_quality_model, quality_score
from panelforge.llm.repeats import remove_repeats
from panelforge.llm.sharding import assign_shards
from panelforge.llm.simhash import simhash_groups
from panelforge.llm.url_filter import UrlRule, filter_urls
from panelforge.sources.tables import TableSet

#: Hosts and sections that crawls of the example domains keep or leave out.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
#: Score from which a document counts as good.
QUALITY_THRESHOLD = 0.3
#: Vectors that a nearest-neighbour search keeps in view; finds 98 of 100 neighbours among random directions.
SEARCH_BEAM = 256


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key falls into the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = simhash_groups(TableSet(spark, tables_dir).table("documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared three-word sequences, from a similarity of 90 per cent."""
    return jaccard_groups(TableSet(spark, tables_dir).table("documents"), size=3, percent=90)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of exactly worded phrases."""
    found = scan_licenses(TableSet(spark, tables_dir).table("documents"))
    base = F.filter("matches", lambda m: m["phrase"] & (m["edits"] == 0))
    starts = F.transform(base, lambda m: m["first_word"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
        "matches",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document on one of eight equal shards, and where it would go if a ninth joined."""
    placed = assign_shards(TableSet(spark, tables_dir).table("documents"), weights=(1.0,) * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict of every crawled page."""
    return filter_urls(TableSet(spark, tables_dir).table("pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and number of word edits."""
    tables = TableSet(spark, tables_dir)
    return benchmark_passages(tables.table("documents"), tables.table("benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    tables = TableSet(spark, tables_dir)
    docs, labels = tables.table("documents"), tables.table("labels")
    model = fit_quality_model(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(TableSet(spark, tables_dir).table("documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer group in every document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(TableSet(spark, tables_dir).table("documents"), *files)
    return alignment_scores(aligned, pinned(link_frequencies(aligned)))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing strings of 400 bytes that occur twice or more leaves of every document.

    ``kept_sha256`` is taken from the remaining bytes. ``text`` shows them with
    a replacement character where a cut parted the bytes of one character.
    """
    left = remove_repeats(TableSet(spark, tables_dir).table("documents"), length=400)
    counts = [f"stripped.{c}" for c in ("n_bytes", "n_removed", "n_spans")]
    text = F.make_valid_utf8(F.col("stripped.kept").cast("string")).alias("text")
    return left.select("doc_id", *counts, F.sha2("stripped.kept", 256).alias("kept_sha256"), text)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = TableSet(spark, tables_dir).table("embeddings")
    return nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0), nearest=20, beam=SEARCH_BEAM)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    docs = TableSet(spark, tables_dir).table("documents")
    apart = held_out("doc_id", 7, 2)
    scored = score_texts(docs, docs.where(~apart))
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])
