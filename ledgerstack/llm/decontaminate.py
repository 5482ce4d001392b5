"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of ``WINDOW`` consecutive words.  A window lies in a
document only if all its shingles do, so its rarest shingle alone, the prefix of
its shingles in order of rarity, must occur there.  Only these prefix shingles are
joined; the place of the shingle in the window and the length of the document
bound where the window can lie, and the words there are compared one by one.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  An item of fewer words than a window, but not none, is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .words import ALPHANUMERIC, pieces, shingles, split_words

WINDOW = 10
SHINGLE = 3
#: Slots of the table that drops document shingles no item has; it takes one bit each.
FILTER_SLOTS = 1 << 22
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column | str) -> Column:
    """Lower-cased words of a text; NULL has none."""
    low = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_LOWER)
    return F.regexp_extract_all(low, F.lit(WORD_PATTERN), F.lit(0))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``words``, their number ``n`` and the ids of items that hold them."""
    n = F.size("all_words")
    return (items.select("item_id", word_list(F.col("text")).alias("all_words")).filter(n > 0)
            .select("item_id", "all_words", F.explode(F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1))))
                    .alias("at"))
            .select("item_id", F.slice("all_words", F.col("at"), F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("n", F.size("words")))


def _window_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the distinct shingles of each window with the first place of each."""
    for batch in batches:
        texts = batch.column("text")
        widths = np.minimum(batch.column("n").to_numpy(), SHINGLE)
        words, found = split_words(texts, ALPHANUMERIC), {}
        for width in np.unique(widths):
            hashes, at = shingles(words, int(width))
            rows = np.searchsorted(words.first, at, side="right") - 1
            for row, place, value in zip(rows, at - words.first[rows], hashes.view(np.int64), strict=True):
                if widths[row] == width:
                    found.setdefault(int(row), {}).setdefault(int(value), int(place))
        yield pa.RecordBatch.from_pydict({
            "window": batch.column("window"), "width": pa.array(widths.astype(np.int32)),
            "shingles": pa.array([[{"shingle": k, "place": v} for k, v in found[i].items()]
                                  for i in range(len(texts))],
                                 pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())])))})


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)


def _known(words, widths: list[int], bits: np.ndarray):
    """Shingles of a batch that the filter lets through: their hashes and first words."""
    for width in widths:
        hashes, at = shingles(words, width)
        slots = _slots(hashes)
        keep = (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
        yield hashes[keep].view(np.int64), at[keep]


def _slot_bits(tokens: DataFrame) -> np.ndarray:
    """The shingles' slots as bits; at most ``FILTER_SLOTS`` numbers reach the driver."""
    rows = tokens.select(F.col("shingle").bitwiseAND(FILTER_SLOTS - 1).alias("slot")).distinct().toArrow()
    bits = np.zeros(FILTER_SLOTS, dtype=np.uint8)
    bits[rows["slot"].to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def _shingle_counts(docs: DataFrame, widths: list[int], bits: np.ndarray) -> DataFrame:
    """How often each item shingle occurs in the documents."""
    def count(batches):
        for batch in batches:
            texts = batch.column(0)
            found = [np.zeros(0, np.int64)]
            for piece in pieces(texts):
                found += [h for h, _ in _known(split_words(texts[piece], ALPHANUMERIC), widths, bits)]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["shingle", "count"])

    return docs.select("text").mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(
        F.sum("count").alias("count"))


def _shingle_places(docs: DataFrame, widths: list[int], bits: np.ndarray, window: int) -> DataFrame:
    """Per document its number of words and the places of prefix shingles, each with the words around it."""
    around = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("from", pa.int64()), ("words", pa.string())])

    def places(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = split_words(batch.column("text")[piece], ALPHANUMERIC)
                n = len(words.first) - 1
                found: list[list] = [[] for _ in range(n)]
                for hashes, at in _known(words, widths, bits):
                    rows = np.searchsorted(words.first, at, side="right") - 1
                    begin = np.maximum(at - window + 1, words.first[rows])
                    end = np.minimum(at + window, words.first[rows + 1])
                    for h, a, row, b, e in zip(hashes.tolist(), at.tolist(), rows.tolist(), begin.tolist(),
                                               end.tolist(), strict=True):
                        first = int(words.first[row])
                        text = words.data[words.starts[b]:words.ends[e - 1]].tobytes().translate(_GAPS)
                        found[row].append({"shingle": h, "at": a - first, "from": b - first,
                                           "words": b" ".join(text.split()).decode()})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], pa.array(np.diff(words.first).astype(np.int64)),
                     pa.array(found, pa.list_(around))], ["doc_id", "n_words", "places"])

    return docs.select("doc_id", "text").mapInArrow(
        places, "doc_id long, n_words long,"
                " places array<struct<shingle: long, at: long, `from`: long, words: string>>")


_GAPS = bytes([32, *range(1, 256)])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``spans`` (start and length in words of each item window in it) and ``item_ids``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  Rows that share a ``doc_id``, or have none, get the spans of all of them.  Texts that are NULL, empty or without words have no words and no spans; items
    without words match nothing; items with a NULL id match but aren't listed.  Repeated items count once
    per id.  Without documents the result is empty, without items nothing is hit.
    """
    windows = stored(item_windows(items, window).withColumn("window", F.monotonically_increasing_id()), "windows")
    tokens = stored(windows.select("window", "n", F.concat_ws(" ", "words").alias("text"))
                    .mapInArrow(_window_shingles, "window long, width int,"
                                                  " shingles array<struct<shingle: long, place: int>>")
                    .select("window", "width", F.inline("shingles")), "window-shingles")
    widths = sorted(r.width for r in tokens.select("width").distinct().collect())  # at most SHINGLE numbers
    counts = _shingle_counts(docs, widths, _slot_bits(tokens))
    rarest = (tokens.join(counts, "shingle", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "place"))
                                     .alias("rarest"))
              .select("window", "rarest.*").filter("count > 0").drop("count"))
    prefixes = stored(windows.join(rarest, "window").select("shingle", "place", "words", "n", "item_ids"), "prefixes")

    places = stored(_shingle_places(docs, widths, _slot_bits(prefixes), window), "shingle-places")
    start = F.col("at") - F.col("place")
    hits = (places.filter(F.size("places") > 0).select("doc_id", "n_words", F.inline("places"))
            .withColumnRenamed("words", "around")
            .join(prefixes, "shingle")
            .filter((start >= 0) & (start + F.col("n") <= F.col("n_words")))
            .filter(F.slice(F.split("around", " "), (start - F.col("from") + 1).cast("int"), F.col("n"))
                    == F.col("words"))
            .select("doc_id", F.struct(start.alias("start"), F.col("n").cast("long").alias("length")).alias("span"),
                    "item_ids")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                   F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    return (places.select("doc_id", "n_words").join(hits.withColumnRenamed("doc_id", "of"),
                                                    F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words",
                    F.coalesce("spans", F.array().cast("array<struct<start: long, length: long>>")).alias("spans"),
                    F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")))


def covered_words(spans: Column | str) -> Column:
    """Words inside any of the sorted spans, each counted once."""
    zero = F.lit(0).cast("long")
    step = F.aggregate(
        spans, F.struct(zero.alias("end"), zero.alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), zero)).alias("n")))
    return step["n"]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items concerned."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of an item, all columns kept."""
    found = stored(find_passages(docs, items).filter(F.size("spans") > 0).select("doc_id"), "overlapping")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
