"""Document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text; a chunk ends where the hash meets
a mask, so boundaries depend on the content near them and move along when
text is inserted or removed. Chunking is normalised: before the usual length
a strict mask makes a boundary rare, after it a loose one makes it likely,
which keeps lengths close together. A fingerprint lists the digest of every
distinct chunk with its length, and containment is the share of one text's
chunk bytes that another text has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.text import SegmentHasher, mix, slices, utf8

# Chunk lengths in bytes: smallest, usual, largest.
SMALLEST, USUAL, LARGEST = 8, 32, 128
STRICT, LOOSE = np.uint32(0x3F << 26), np.uint32(0x07 << 29)

# One random value for each byte; the top bits of the hash see the last 8 bytes.
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash after each byte: the values of the last 8 bytes, each shifted by four bits per step."""
    hashes = _GEAR[data]
    for step in (1, 2, 4):
        shifted = hashes[:-step] << np.uint32(4 * step)
        hashes[step:] += shifted
    return hashes


def chunk_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of every chunk of every text, one chunk of all texts at a time."""
    hashes = _gear_hashes(data)
    far = np.int64(len(data) + LARGEST)
    strict = np.append(np.flatnonzero((hashes & STRICT) == 0) + 1, far)
    loose = np.append(np.flatnonzero((hashes & LOOSE) == 0) + 1, far)
    owner = np.flatnonzero(ends > starts)
    at, last = starts[owner], ends[owner]
    found = []
    while len(owner):
        cut = strict[np.searchsorted(strict, at + SMALLEST)]
        late = cut >= at + USUAL
        if late.any():
            cut[late] = loose[np.searchsorted(loose, at[late] + USUAL)]
        cut = np.minimum(np.minimum(cut, at + LARGEST), last)
        found.append((owner, at, cut))
        more = cut < last
        owner, at, last = owner[more], cut[more], last[more]
    if not found:
        return owner, at, last
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def chunk_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct chunks of every text: a 32-bit digest above eight bits of length."""
    data, starts, ends = utf8(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(starts)
    owner, begin, end = chunk_ends(data, starts, ends)
    digest = SegmentHasher(data)(begin, end) >> np.uint64(32)
    chunks = (digest << np.uint64(8)) | (end - begin).astype(np.uint64)
    order = np.lexsort((chunks, owner))
    owner, chunks = owner[order], chunks[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (chunks[1:] != chunks[:-1]))
    owner, chunks = owner[new], chunks[new]
    return np.split(chunks, np.searchsorted(owner, np.arange(1, len(starts))))


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of the chunk bytes of ``part`` that ``whole`` has too; 1 for an empty ``part`` in an empty ``whole``."""
    length = (part & np.uint64(255)).astype(np.int64)
    if not len(part):
        return float(not len(whole))
    if not len(whole):
        return 0.0
    where = np.minimum(np.searchsorted(whole, part), len(whole) - 1)
    return float(length[whole[where] == part].sum() / length.sum())


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits, ten for each chunk."""
    raw = chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:]
    return raw.tobytes().hex()


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text: ``id_column`` and ``fingerprint``, one row per input row.

    Equal texts have equal fingerprints; that of a NULL or empty text is
    empty. Other columns are not read.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                made = [as_text(c) for c in chunk_sets(part.column(1))]
                yield pa.record_batch([part.column(0), pa.array(made, pa.string())], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(make, f"`{id_column}` {kind}, fingerprint string")


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deal the texts into runs of neighbouring ids that overlap by one row.

    Returns ``run``, ``ghost``, ``id`` and ``text``. The runs begin at ids
    taken from the data. The first row of a run also ends the run before it,
    as a ghost, and the last run ends with the first row of all, so that the
    row after every other row is in the same run.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / n) for k in range(n)])
    starts = texts.agg(F.percentile_approx("id", shares, F.lit(10 * n)), F.min("id")).first()
    heads = np.unique(np.array([*(starts[0] or []), *starts[1:]] if starts[0] else [0], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "ghost", "id", "text"]
        for batch in batches:
            run = np.searchsorted(heads, batch.column(0).to_numpy(), side="right") - 1
            is_head = heads[run] == batch.column(0).to_numpy()
            yield pa.record_batch([pa.array(run), pa.array(np.zeros(len(run), bool)), *batch.columns], names)
            if is_head.any():
                again = batch.filter(pa.array(is_head))
                before = (run[is_head] - 1) % len(heads)
                yield pa.record_batch([pa.array(before), pa.array(np.ones(len(before), bool)), *again.columns], names)

    return texts.mapInArrow(deal, "run long, ghost boolean, id long, text string")


def edited_likeness(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Hold every text against an edited copy and against the next text.

    The edited copy has the last quarter of the characters replaced by the
    beginning of the next text in ascending order of id; after the last text
    comes the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``: the share of the text's chunks found in the other one. Rows
    with a NULL id have no place in the order and are left out; NULL texts are
    empty; rows that repeat an id follow one another in the order of their texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for whole in batches:
            for batch in slices(whole, whole.column(3)):
                rows = batch if waiting is None else pa.concat_batches([waiting, batch])
                waiting = rows.slice(len(rows) - 1)
                own = ~rows.column(1).to_numpy(zero_copy_only=False)[:-1]
                if not own.any():
                    continue
                texts = [t or "" for t in rows.column(3).to_pylist()]
                edited = [
                    t[: len(t) - len(t) // 4] + after[: len(t) // 4] if mine else ""
                    for t, after, mine in zip(texts[:-1], texts[1:], own, strict=True)
                ]
                made, changed = chunk_sets(rows.column(3)), chunk_sets(pa.array(edited, pa.large_string()))
                out = [
                    {
                        "doc_id": i,
                        "n_chars": len(texts[k]),
                        "edited_sha256": hashlib.sha256(edited[k].encode("utf-8")).hexdigest(),
                        "fingerprint": as_text(made[k]),
                        "edited_fingerprint": as_text(changed[k]),
                        "near_edited": containment(made[k], changed[k]),
                        "near_next": containment(made[k], made[k + 1]),
                    }
                    for k, i in enumerate(rows.column(2).to_pylist()[:-1])
                    if own[k]
                ]
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_chars", pa.int64()),
            ("edited_sha256", pa.string()),
            ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()),
            ("near_edited", pa.float64()),
            ("near_next", pa.float64()),
        ]
    )
    return (
        with_next_text(docs, id_column, text_column)
        .repartition("run")
        .sortWithinPartitions("run", "ghost", "id", "text")
        .mapInArrow(
            compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
