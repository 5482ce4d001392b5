"""Drop lines that an earlier document has already, by probing an index of repeated lines.

Lines found in two or more documents go into an index: a minimal perfect hash numbers the keys of each
shard without storing them, and compact arrays hold every key's fingerprint, count and first document.
Documents then probe these arrays.  Probes are dealt out in order of shard and document, so a line that a
third of all documents share is spread over many tasks, each of which reads the shard it needs.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import free_name, new_folder, open_folder, stored
from .words import mix

#: Shorter lines, in characters, are never dropped.
LEAST_CHARACTERS = 10
#: Repeated lines that a shard of the index holds on average; one takes about 25 bytes.
SHARD_LINES = 1 << 20
#: Bits per key at each level of the perfect hash.
SPREAD = 2
_WHITE = b" \t\n\x0b\x0c\r"
_NO_ID = (1 << 63) - 1


class PerfectHash:
    """Numbers n known distinct 64-bit keys from 0 to n - 1 without storing them.

    Each level has a bit for every key that is alone in its slot there; the others go on to the next
    level.  A key's number is the count of bits before its own.  Unknown keys get any number or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks, below = [], 0
        for bits in levels:
            self._ranks.append(below + np.cumsum(bits, dtype=np.int64) - 1)
            below += int(np.count_nonzero(bits))

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        start = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + start) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, keys = [], np.unique(keys)
        while len(keys):
            size = SPREAD * len(keys)
            slots = cls._slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(bits))
            here = bits[slots]
            out[left[here]] = self._ranks[level][slots[here]]
            left = left[~here]
        return out


class LineShard:
    """Fingerprint, count and first document of the repeated lines in one shard.

    ``arrays`` holds these in the order of the perfect hash.  Of different lines with the same 64-bit key, which are very
    rare, only one can have its number; the others stand after all numbered lines and are looked up one by one.
    """

    def __init__(self, numbering: PerfectHash, **arrays: np.ndarray):
        self.numbering, self.arrays = numbering, arrays
        self.numbered = sum(int(np.count_nonzero(bits)) for bits in numbering.levels)

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineShard:
        numbering = PerfectHash.build(keys.view(np.uint64))
        _, first = np.unique(keys, return_index=True)
        order = np.concatenate([first[np.argsort(numbering.numbers(keys[first].view(np.uint64)))],
                                np.setdiff1d(np.arange(len(keys)), first)])
        return cls(numbering, fingerprints=fingerprints[order], counts=counts[order], owners=owners[order],
                   same_keys=keys[order[len(first):]])

    def to_bytes(self) -> bytes:
        levels = self.numbering.levels
        out = io.BytesIO()
        np.savez(out, sizes=np.array([len(x) for x in levels], dtype=np.int64),
                 bits=np.packbits(np.concatenate([*levels, np.zeros(0, bool)])), **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineShard:
        with np.load(io.BytesIO(data)) as part:
            bits = np.unpackbits(part["bits"], count=int(part["sizes"].sum())).astype(bool)
            levels = np.split(bits, np.cumsum(part["sizes"])[:-1]) if len(part["sizes"]) else []
            return cls(PerfectHash(levels), **{c: part[c] for c in part.files if c not in ("bits", "sizes")})

    def first_documents(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lines are repeated ones, and the first document of each of these."""
        at, known_prints = self.numbering.numbers(keys.view(np.uint64)), self.arrays["fingerprints"]
        known = at >= 0
        known[known] = known_prints[at[known]] == fingerprints[known]
        for i, key in enumerate(self.arrays["same_keys"], self.numbered):
            same = (keys == key) & (fingerprints == known_prints[i])
            at[same], known[same] = i, True
        return known, self.arrays["owners"][at[known]]


def _line_keys(docs: DataFrame) -> DataFrame:
    """Distinct lines of every document: 64-bit key, 64-bit fingerprint and the line numbers."""
    def keys(batches):
        for batch in batches:
            ids, hashes, numbers = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(),
                                 batch.column("text").fill_null("").cast(pa.binary()).to_pylist(), strict=True):
                found: dict[bytes, list[int]] = {}
                for i, line in enumerate(text.split(b"\n")):
                    line = line.strip(_WHITE).lower()  # lower-cases A-Z only
                    if len(line) >= LEAST_CHARACTERS and (len(line) >= 4 * LEAST_CHARACTERS
                                                          or len(line.decode()) >= LEAST_CHARACTERS):
                        found.setdefault(xxhash.xxh3_128_digest(line), []).append(i)
                ids += [_NO_ID if doc is None else doc] * len(found)
                hashes += found.keys()
                numbers += found.values()
            both = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                 pa.array(numbers, pa.list_(pa.int32()))], ["doc_id", "key", "fingerprint", "lines"])

    return docs.select("doc_id", "text").mapInArrow(
        keys, "doc_id long, key long, fingerprint long, lines array<int>")


def build_index(lines: DataFrame, folder: str) -> int:
    """Write the index of repeated lines to ``folder``, a file per shard; returns the number of shards."""
    repeated = stored(lines.groupBy("key", "fingerprint")
                      .agg(F.count("*").alias("n"), F.min("doc_id").alias("owner")).filter("n > 1"), "repeated-lines")
    shards = -(-repeated.count() // SHARD_LINES) or 1

    def write(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("key", "fingerprint", "n", "owner")}
        shard = table.column("shard")[0].as_py()
        system, top = open_folder(folder)
        system.create_dir(top, recursive=True)
        part = f"{top}/{xxhash.xxh3_64_hexdigest(columns['key'].tobytes())}.{np.random.default_rng().integers(1 << 60)}"
        with system.open_output_stream(part) as out:
            out.write(LineShard.build(columns["key"], columns["fingerprint"], columns["n"].astype(np.int64),
                                      columns["owner"]).to_bytes())
        system.move(part, f"{top}/{shard}")
        return pa.table({"shard": [shard]})

    (repeated.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard")
     .applyInArrow(write, "shard long").write.format("noop").mode("overwrite").save())
    return shards


def _repeats(lines: DataFrame, folder: str, shards: int) -> DataFrame:
    """Line numbers, per document, of lines that an earlier document has."""
    def probe(batches):
        system, top = open_folder(folder)
        shard, at = None, None
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            for number in np.unique(numbers):
                if number != at:
                    path, at = f"{top}/{number}", number
                    if system.get_file_info(path).type.name == "NotFound":
                        shard = None  # no repeated line has this number
                    else:
                        with system.open_input_stream(path) as file:
                            shard = LineShard.from_bytes(file.read())
                if shard is None:
                    continue
                rows = np.flatnonzero(numbers == number)
                part = batch.take(pa.array(rows))
                late, first = shard.first_documents(part.column("key").to_numpy(),
                                                    part.column("fingerprint").to_numpy())
                late[late] = first != part.column("doc_id").to_numpy()[late]
                yield part.filter(pa.array(late)).select(["doc_id", "lines"])

    n = max(lines.sparkSession.sparkContext.defaultParallelism,
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (lines.withColumn("shard", F.pmod("key", F.lit(shards)))
            .repartitionByRange(n, "shard", "doc_id").sortWithinPartitions("shard")
            .mapInArrow(probe, "doc_id long, lines array<int>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("dropped_lines")))


def drop_repeated_lines(docs: DataFrame, counts: bool = True) -> DataFrame:
    """All rows of ``docs`` with repeated lines cut from ``text``, ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z lower-cased.  A line of at least
    ``LEAST_CHARACTERS`` found in two or more rows stays only in the smallest ``doc_id`` that has it.  NULL
    and empty texts are one empty line, and become empty texts.  Rows that share a ``doc_id`` keep and lose
    the same lines; those without one come last.  Other columns are kept; earlier ``n_lines`` and
    ``n_dropped`` are replaced, unless ``counts`` is off, which gives the columns of ``docs`` only.
    """
    lines = stored(_line_keys(docs), "line-keys")
    folder = new_folder(docs.sparkSession, "line-index")
    doc, gone_lines = free_name("line_doc", docs.columns), free_name("dropped_lines", docs.columns)
    repeats = _repeats(lines, folder, build_index(lines, folder)).toDF(doc, gone_lines)
    added = ["n_lines", "n_dropped"] if counts else []
    joined = docs.select(*(c for c in docs.columns if c not in added)).join(
        repeats, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col(doc), "left").drop(doc)
    schema = joined.drop(gone_lines).schema
    for name in added:
        schema = schema.add(name, "long")

    def cut(batches):
        for batch in batches:
            texts, sizes, dropped = [], [], []
            for text, gone in zip(batch.column("text").fill_null("").to_pylist(),
                                  batch.column(gone_lines).to_pylist(), strict=True):
                lines = text.split("\n")
                gone = {i for i in gone or () if i < len(lines)}
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
                sizes.append(len(lines))
                dropped.append(len(gone))
            new = {"text": pa.array(texts, pa.string())} | {
                name: pa.array(n, pa.int64()) for name, n in zip(added, (sizes, dropped))}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in schema.names],
                                             schema.names)

    return joined.mapInArrow(cut, schema)


def first_lines_only(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are cut."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
