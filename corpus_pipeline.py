"""From raw documents to packed training sequences, in stages that are each stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.documents import read_documents
from cohortlens.llm.languages import identify_languages, learn_languages
from cohortlens.llm.lines import apply_quality_rules
from cohortlens.llm.near_copies import near_copies
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.passages import remove_repeated_passages
from cohortlens.llm.tokens import tokenizer_definition
from cohortlens.session import work_path


def _aside(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads; the rest of each row is set aside, so that no column it adds can clash."""
    return docs.select(*read, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_row"))


def _back(rows: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with a new text and its length; documents left without a word go."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return rows.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(
        *(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a host repeats everywhere."""
    return _back(apply_quality_rules(_aside(docs, "doc_id", "text", "source")).where("kept"), docs, "kept_text")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in; without any label, all stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return _back(identify_languages(_aside(docs, "doc_id", "text"), model).where("NOT rejected"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows are told apart by a hash of id and text, so that those without an id, or with a
    shared one, are documents of their own. Of rows alike in both, one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_copies(keyed.select(F.col("_row").alias("doc_id"), "text"), percent=80).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first._row"), "_row").dropDuplicates(["_row"]).select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; all else stays as it is, line breaks too."""
    return _back(remove_repeated_passages(_aside(docs, "doc_id", "text")), docs, "kept")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [("quality", quality), ("language", language), ("near_duplicates", near_duplicates),
          ("repeated_passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each is written and read again by the next."""
    docs, folder = read_documents(spark, sf_dir), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
