"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join never compares all pairs and loses no link:

1. **Prefixes.** Two linked sets have so much in common that the shingles of
   smallest hash in both share a known number. A document whose smallest
   shingles occur in too few other documents links with nothing and is left out of the next steps.
2. **Keys.** The shingle hashes of a document are dealt into more parts than
   two linked sets can have differing shingles. Two linked sets then agree in
   whole parts, so the hash of a part is a key that linked documents share. Sets of different size
   meet because a document near the end of a size class also makes the keys
   of the next class.
3. **Families.** Documents that share a key are joined to the first of them,
   and connected components of these candidate links make families. A family
   is small unless the corpus holds many versions of one text.
4. **T-occurrence search** (DivideSkip) inside a family: to link, a document
   must occur in at least T of the inverted lists of another one's shingles.
   The short lists are merged and counted, the long ones are only probed by
   binary search for documents that the short ones leave possible. Documents
   that are already in one component need no further probe, so a family of
   thousands of versions costs little more than its size.

Sets that hold too many shingles for one task are dealt into blocks, and each
pair of blocks is searched by a task of its own. Before that, all sets are
held against one pivot of the family: only blocks with sets that the pivot
did not link have to be paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmart.llm.components import connected_components
from appmart.llm.storage import stored, within_reach
from appmart.llm.text import SegmentHasher, mix, shingle_hashes, slices, utf8, words

# Words are separated by ASCII white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

# Shingles that one search task holds at most, unless one set alone has more.
BLOCK_SHINGLES = 4_000_000

CLASS_RATIO = 1.3


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    data, starts, ends = utf8(texts)
    begin, end, first = words(data, starts, ends, IN_WORD)
    hashes = SegmentHasher(data, lower=True)(begin, end)
    rolled = shingle_hashes(hashes, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        else:
            out.append(shingle_hashes(hashes[a:b], b - a) if b > a else rolled[:0])
    return out


def set_digest(shingles: np.ndarray) -> int:
    """64-bit key of a whole set, as a signed number."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


class PartKeys:
    """Keys of shingle sets such that any two sets that link share one.

    The shingles are dealt into parts, whose hashes are the keys. A set makes
    no key of its smallest parts, which other texts with a common passage
    would often share. Two sets that link agree in more parts than are left
    out, and the parts in which they agree have equal sizes in both, so at
    least one of these makes a key in both. An empty part says nothing, so
    where one would make a key, the shingles of smallest hash do so instead:
    one more than a partner may lack.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self._classes: list[tuple[int, int]] = [(1, 1)]  # smallest and largest size of each

    def _class(self, k: int) -> tuple[int, int]:
        while len(self._classes) <= k:
            low = self._classes[-1][1] + 1
            # A partner has at most size / percent shingles: never beyond the next class.
            self._classes.append((low, max(int(low * CLASS_RATIO), -(-100 * low // self.percent))))
        return self._classes[k]

    def _keys(self, shingles: np.ndarray, scheme: int, largest: int) -> np.ndarray:
        """Keys by one way to deal the shingles; two sets that meet in it have at most ``largest`` shingles together."""
        differing = largest * (100 - self.percent) // (100 + self.percent)
        kept = differing + 1
        parts = kept + -(-3 * differing // 10)
        scrambled = mix(shingles + np.uint64(scheme))
        part = ((scrambled >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        # Sums of 32-bit halves stay exact in doubles.
        low_half = np.bincount(part, (scrambled & np.uint64(0xFFFFFFFF)).astype(np.float64), parts)
        high_half = np.bincount(part, (shingles >> np.uint64(32)).astype(np.float64), parts)
        keys = mix(
            low_half.astype(np.uint64)
            + (high_half.astype(np.uint64) << np.uint64(20))
            + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            + np.uint64(scheme)
        )
        size = np.bincount(part, minlength=parts)
        order = np.argsort(-size, kind="stable")[:kept]
        keys = keys[order[size[order] > 0]]
        if len(keys) < kept:
            # The set is sorted, so the smallest hashes come first.
            n = len(shingles)
            keys = np.append(keys, shingles[: n - -(-self.percent * n // 100) + 1])
        return keys

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """Keys to meet sets of the same class, and of the next or last one where a partner may be in it."""
        n = len(shingles)
        if not n:
            return shingles
        k = 0
        while self._class(k)[1] < n:
            k += 1
        found = [self._keys(shingles, 2 * k, 2 * self._class(k)[1])]
        for lower in (k - 1, k):
            if lower < 0:
                continue
            top, above = self._class(lower)[1], self._class(lower + 1)
            if (self.percent * n <= 100 * top) if lower < k else (100 * n >= self.percent * above[0]):
                found.append(self._keys(shingles, 2 * lower + 1, top + min(above[1], 100 * top // self.percent)))
        return np.concatenate(found)


def _required(size: int, other: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap at which sets of these sizes reach the threshold."""
    return -(-percent * (size + other) // (100 + percent))


def search_links(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that join all sets reaching the threshold, found by T-occurrence search.

    Returns pairs of positions that connect exactly the sets which links
    connect; links inside a component found before are left out. With
    ``split``, only sets before that position are held against those from it on.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    tokens, token = np.unique(np.concatenate(sets) if n else np.zeros(0, np.uint64), return_inverse=True)
    order = np.lexsort((owner, token))
    lists = owner[order]
    token = token.astype(np.int32)
    entry = token[order] * np.int64(n) + lists  # sorted: one binary search finds a document in a list
    length = np.bincount(token, minlength=len(tokens))
    begin = np.cumsum(length) - length
    first = np.cumsum(sizes) - sizes
    component = np.arange(n)
    members: dict[int, list[int]] = {}
    found = []
    for i in range(n if split is None else split):
        if len(members.get(int(component[i]), ())) == n:
            break
        mine = token[first[i] : first[i] + sizes[i]]
        if not len(mine):
            continue
        least = int(-(-percent * sizes[i] // 100))  # the smallest overlap with any partner
        by_length = mine[np.argsort(length[mine], kind="stable")]
        # Long lists: fewer than the required overlap, so a partner also occurs in short ones.
        longest = int(length[by_length[-1]])
        n_long = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)))
        short, long = by_length[: len(mine) - n_long], by_length[len(mine) - n_long :]
        spans = length[short]
        at = np.repeat(begin[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        if len(at) < n // 8:
            others, seen = np.unique(lists[at], return_counts=True)
        else:
            seen = np.bincount(lists[at], minlength=n)
            others = np.flatnonzero(seen)
            seen = seen[others]
        need = _required(int(sizes[i]), sizes[others], percent)
        possible = (seen >= need - n_long) & (component[others] != component[i]) & (others >= (i + 1 if split is None else split))
        rest, seen, need = others[possible], seen[possible], need[possible]
        while len(rest):
            j = int(rest[0])
            overlap = int(seen[0])
            if n_long:
                wanted = long.astype(np.int64) * n + j
                where = np.minimum(np.searchsorted(entry, wanted), len(entry) - 1)
                overlap += int((entry[where] == wanted).sum())
            if overlap >= need[0]:
                found.append((i, j))
                # The smaller component takes the name of the larger one.
                one, two = sorted((int(component[i]), int(component[j])), key=lambda c: len(members.get(c, ())))
                moved = members.pop(one, [one])
                component[moved] = two
                members.setdefault(two, [two]).extend(moved)
                keep = component[rest] != two
            else:
                keep = np.arange(len(rest)) > 0
            rest, seen, need = rest[keep], seen[keep], need[keep]
    return found


def _profiles(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                sets = shingle_sets(part.column(1), width)
                yield pa.record_batch(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64()),
                    ],
                    ["id", "text_hash", "n_shingles", "digest"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column, F.xxhash64(text_column)).mapInArrow(
        profile, f"id {kind}, text_hash long, n_shingles long, digest long"
    )


def shared_least(size: int, percent: int) -> int:
    """Shingles that the prefixes of a set of this size and of any linked set have in common at least."""
    return 1 + -(-percent * size // 100) // 16


def prefix_length(size: int, percent: int) -> int:
    """Number of smallest shingles that make the prefix of a set.

    Linked sets share ``percent`` of the larger one. So of the common
    shingles, the first ones lie behind at most the rest of either set.
    """
    return size - -(-percent * size // 100) + shared_least(size, percent)


def _linkable(docs: DataFrame, profiles: DataFrame, text_column: str, width: int, percent: int) -> DataFrame:
    """The texts whose prefixes have enough in common with those of other sets to link with one."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(0)):
                by_digest = {set_digest(s): s[: prefix_length(len(s), percent)]
                             for s in shingle_sets(part.column(0), width) if len(s)}
                if by_digest:
                    owners = np.repeat(np.fromiter(by_digest, np.int64), [len(s) for s in by_digest.values()])
                    shingles = np.concatenate(list(by_digest.values())).view(np.int64)
                    yield pa.record_batch([pa.array(shingles), pa.array(owners)], ["shingle", "digest"])

    one_shingle = Window.partitionBy("shingle").orderBy("digest")
    shared = (
        docs.select(text_column).mapInArrow(prefixes, "shingle long, digest long")
        .select("digest", F.lag("digest").over(one_shingle).alias("before"), F.lead("digest").over(one_shingle).alias("after"))
        .where("before <> digest or after <> digest")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("n_shared"))
    )
    least = F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 16) + 1
    found = profiles.join(shared, "digest").where(F.col("n_shared") >= least).select("text_hash").distinct()
    return docs.select(text_column).join(
        within_reach(stored(found)), F.xxhash64(text_column) == F.col("text_hash"), "left_semi"
    )


def _candidate_links(docs: DataFrame, text_column: str, width: int, percent: int) -> DataFrame:
    """Pairs of set digests that share a key: each set with the first one of its key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = PartKeys(percent)
        for batch in batches:
            for part in slices(batch, batch.column(0)):
                by_digest = {set_digest(s): s for s in shingle_sets(part.column(0), width) if len(s)}
                made = [make(s) for s in by_digest.values()]
                if made:
                    owners = np.repeat(np.fromiter(by_digest, np.int64, len(made)), [len(m) for m in made])
                    yield pa.record_batch(
                        [pa.array(np.concatenate(made).view(np.int64)), pa.array(owners)], ["key", "digest"]
                    )

    def first_of_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, digest = (batch.column(c).to_numpy() for c in (0, 1))
            new = np.append(True, key[1:] != key[:-1])
            first = digest[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            if last_key == key[0]:
                same = int(np.searchsorted(key, key[0], side="right"))
                first = np.concatenate([np.full(same, last_first), first[same:]])
            last_key, last_first = key[-1], first[-1]
            pairs = np.unique(np.stack([first, digest], 1)[first != digest], axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keyed = docs.select(text_column).mapInArrow(keys, "key long, digest long")
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(first_of_key, "a long, b long")
        .distinct()
    )


def _texts(members: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``members`` (id, digest and further columns) with ``text`` instead of the id."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(within_reach(members), "id").select(*[c for c in members.columns if c != "id"], "text")


def _to_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Put packed shingle sets in the place of the texts in the last column."""
    for batch in batches:
        names = [*batch.schema.names[:-1], "shingles"]
        for part in slices(batch, batch.column(len(names) - 1)):
            found = shingle_sets(part.column(len(names) - 1), width)
            digests = part.column(names.index("digest")).to_pylist()
            # Where rows repeat an id, only the text that the digest stands for counts.
            same = [len(s) > 0 and set_digest(s) == d for s, d in zip(found, digests, strict=True)]
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.record_batch([*part.columns[:-1], packed], names).filter(pa.array(same))


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """Packed shingle sets instead of the texts."""
    kinds = ", ".join(f"{name} {kind}" for name, kind in texts.dtypes if name != "text")
    return texts.mapInArrow(lambda batches: _to_sets(batches, width), f"{kinds}, shingles binary")


def _search(groups: DataFrame, percent: int, *keys: str, width: int = 0) -> DataFrame:
    """Links inside each group of sets; rows with ``side`` 0 are held against all, or against side 1 if there is one.

    With a ``width``, the last column holds texts, which take less room in the shuffle than their sets.
    """

    def search(table: pa.Table) -> pa.Table:
        if width:
            sets = list(_to_sets(table.to_batches(), width))
            if not sets:
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            table = pa.Table.from_batches(sets)
        table = table.sort_by([("side", "ascending"), ("digest", "ascending")])
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        side, digest = table["side"].to_numpy(), table["digest"].to_numpy()
        found = search_links(sets, percent, int((side == 0).sum()) if len(side) and side[-1] else None)
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": digest[found[:, 0]], "b": digest[found[:, 1]]})

    return groups.groupBy(*keys).applyInArrow(search, "a long, b long")


def _links_in_large_families(sets: DataFrame, percent: int) -> DataFrame:
    """Links in families beyond one task: first to the pivot, then from the sets that the pivot did not link."""
    sets = stored(sets.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block")
    columns = ["family", "block", "digest", "shingles", "side"]
    pivots = sets.where("digest = pivot").withColumn("side", F.lit(0)).select("family", every_block, *columns[2:])
    others = sets.where("digest <> pivot").withColumn("side", F.lit(1)).select(*columns)
    to_pivot = stored(_search(pivots.unionByName(others), percent, "family", "block"))
    linked = to_pivot.select(F.col("a").alias("pivot"), F.col("b").alias("digest"))
    outside = sets.join(linked, ["pivot", "digest"], "left_anti").where("digest <> pivot")
    probes = (
        outside.withColumns({"probe": F.col("block"), "side": F.lit(0)})
        .select("family", "probe", every_block, *columns[2:])
    )
    probed = probes.select("family", "probe", "block").distinct()
    indexed = sets.join(probed, ["family", "block"]).withColumn("side", F.lit(1)).select(*probes.columns)
    return to_pivot.unionByName(_search(probes.unionByName(indexed), percent, "family", "probe", "block"))


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` per cent (Jaccard).

    A document's set holds its distinct shingles of ``width`` lower-cased
    words; a shorter text is one shingle; a NULL or empty text, or one of
    white space only, has none and links with nothing. Returns one row per
    input row: ``id_column``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, itself included. Rows that repeat an id
    are kept. A row with a NULL id only joins rows with the same shingles; if
    there are none with an id, its ``component_id`` is NULL. Other columns are not read, so their names
    don't matter.
    """
    return _grouped(docs, id_column, text_column, width, percent).select(
        F.col("id").alias(id_column), "n_shingles", "component_id"
    )


def _grouped(docs: DataFrame, id_column: str, text_column: str, width: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicate_components` with ``id`` and a hash of the text."""
    profiles = stored(_profiles(docs, id_column, text_column, width))
    linkable = _linkable(docs, profiles, text_column, width, percent)
    families = stored(connected_components(_candidate_links(linkable, text_column, width, percent)))
    # One row stands for all that have the same set.
    chosen = (
        profiles.where("digest is not null and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
        .join(families.select(F.col("node").alias("digest"), F.col("component").alias("family")), "digest")
    )
    # Sets link only with sets of similar size, so a family is searched by size class. A set close enough to the
    # next class to have a partner there belongs to both.
    own, up_to = (
        F.floor(F.log(size) / F.log(F.lit(CLASS_RATIO)))
        for size in (F.col("n_shingles"), F.col("n_shingles") * (100.001 / percent))
    )
    classes = F.transform(F.sequence(own, up_to), lambda k: F.xxhash64("family", k))
    chosen = chosen.withColumn("family", F.explode(classes))
    volume = chosen.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.min("digest").alias("pivot")
    )
    members = stored(chosen.join(volume, "family").drop("n_shingles"))
    small = members.where("blocks = 1").select("id", "digest", "family", F.lit(0).alias("side"))
    links = _search(_texts(small, docs, id_column, text_column), percent, "family", width=width)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(
            _links_in_large_families(_sets(_texts(large, docs, id_column, text_column), width), percent)
        )
    components = connected_components(links)
    grouped = profiles.join(components.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )
    least = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return grouped.join(least, "component", "left").select(
        "id", "text_hash", "n_shingles", F.coalesce("least", "id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Returns the input's columns. Rows with a NULL id stay, and so does every
    document without words. Rows that repeat an id are judged by their own
    texts; those that repeat both id and text all stay or all go.
    """
    groups = _grouped(docs, id_column, text_column, width, percent)
    dropped = within_reach(stored(groups.where("component_id < id").select("id", "text_hash").distinct()))
    same = (docs[id_column] == dropped["id"]) & (F.xxhash64(docs[text_column]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")
