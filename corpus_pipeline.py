"""Turn raw documents into packed training sequences.

Toxic documents go, repeated lines are cut, one document of each near-duplicate group stays, documents with
benchmark passages go, and the rest is packed.  Each stage works on all that the one before it kept.

Documents have ``doc_id`` and ``text``; all other columns pass through every stage but the last, whatever they are
called.  NULL and empty texts are no reason to reject a document, but as copies of each other only the first of them
stays.  Of rows that share a ``doc_id`` one stays, and rows without one all stay.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.llm.decontaminate import without_benchmark_passages
from ledgerstack.llm.line_dedup import drop_repeated_lines
from ledgerstack.llm.near_dedup import one_of_each
from ledgerstack.llm.packing import pack
from ledgerstack.llm.toxicity import without_toxic
from ledgerstack.sources.files import read_table
from ledgerstack.sources.shared import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the labels doesn't take for toxic."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier one has; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of fixed length."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
