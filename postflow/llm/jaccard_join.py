"""Links documents whose sets of word shingles are nearly equal.

Two sets can only be similar enough if their smallest elements agree in part,
and that holds under any order of the elements.  So candidates must share an
element at the head of their sets under each of several orders:

1. Under the first order the heads are taken twice as long as needed, which
   obliges partners to share about half of them.  A set whose head shares fewer
   elements with all others together has no partner; most texts end here.  The
   sets left are held to the same rule with all their elements, which rules out
   texts that only have a common passage.
2. Under the second order, sets that share a head element are paired with the
   set of that group which has most in common with others, as an original has.
   This joins large groups of copies with few comparisons.  Elements that many
   sets hold come last in this order, so texts do not meet by a common passage,
   and changed copies of a text meet by their changes first.
3. Sets that share a head element but are still in different components are
   then paired with each other, so that no link is missed.  At the first element
   they share, two sets have at most in common what follows in their order;
   sets for which that is too little at an element are not paired there.

Pairs must also share a head element under the third order, and what each has in
common with all others must suffice, before their whole sets are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import text_column, with_results
from postflow.operators.graph import connected_components
from postflow.sources.tables import table_path
from postflow.sources.workspace import run_dir, shared_dir

SHINGLE_WORDS = 4
#: Least share of common shingles, in hundredths.
SIMILARITY = 85
#: A table of keys is broadcast up to this many rows, some tens of megabytes; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Elements that one task compares at once in the first step.
BUCKET_ELEMENTS = 500_000
#: Elements by which repeated candidate pairs are recognised early.
LEAD = 8
#: An element is usual if more sets than this hold it.
CROWD = 50
#: Usual elements that are sent to every task at most, 4 bytes each; if there are more, those that most sets hold.
USUAL_ELEMENTS = 4_000_000

#: Bits of the outline by which two sets are told apart before they are compared, a multiple of 64.
OUTLINE_BITS = 4096
#: Bytes of a set's key that travel with each of its elements.
OWNER_BYTES = 6

_ORDERS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x5851F42D4C957F2D))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, in order of their hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    for block in words.blocks(texts, words.SPACED):
        every = words.shingles(block.hashes, size)
        for low, high in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            if high - low >= size:
                yield np.unique(every[low:high - size + 1])
            else:
                yield words.shingles(block.hashes[low:high], high - low) if high > low else every[:0]


def _misses(n: int, similarity: int) -> int:
    """How many elements of a set of n a partner may lack."""
    return n * (100 - similarity) // 100


def _needed(n: int, similarity: int) -> int:
    """How many elements of a set's double head a partner must share, whatever its size."""
    return _misses(-(-n * similarity // 100), similarity) + 1


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _short(keys: np.ndarray) -> bytes:
    """The low bytes of each key."""
    return keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :OWNER_BYTES].tobytes()


def _long(packed: bytes) -> np.ndarray:
    """The keys that `_short` packed, without their high bytes."""
    keys = np.zeros((len(packed) // OWNER_BYTES, 8), np.uint8)
    keys[:, :OWNER_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, OWNER_BYTES)
    return keys.view("<i8").reshape(-1)


def _owner(node: str) -> Column:
    """The key of a set as `_shared_counts` returns it."""
    return F.col(node).bitwiseAND(F.lit((1 << 8 * OWNER_BYTES) - 1))


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _heads(documents: DataFrame, text: str, size: int, similarity: int) -> DataFrame:
    """Every row with the size of its set, a key that equal sets share, and its double head under the first order.

    `needed` is how many elements of the head any partner must share.
    """
    def measure(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, keys, heads = [], [], []
        for own in shingle_sets(batch.column(text), size):
            n = len(own)
            sizes.append(n)
            mixed = words.mix(own)
            keys.append(int((mixed.sum() ^ np.bitwise_xor.reduce(mixed * _ORDERS[0])).astype(np.int64)) if n else None)
            heads.append(_binary(own[:2 * _misses(n, similarity) + 1]))
        return {"n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(keys, pa.int64()),
                "head": pa.array(heads, pa.binary()),
                "head_size": pa.array([len(h) // 8 for h in heads], pa.int64()),
                "needed": pa.array([_needed(n, similarity) for n in sizes], pa.int64())}

    return with_results(documents, "n_shingles long, node long, head binary, head_size long, needed long", measure)


def _shared_counts(heads: DataFrame) -> DataFrame:
    """owner and shared: for each set how many elements of its head occur in heads of other sets, or a little more.

    Elements are dealt into ranges of hashes.  Before that, each batch keeps
    one occurrence of an element and settles the others, so an element that
    very many sets hold arrives once from each batch.  Within its range an
    element is told apart by half of its hash, and a set by the low bytes of
    its key.  Where two coincide the count is too high, never too low, so as a
    bound on what a set can share it holds.

    Usual elements are returned too, with the number of sets that hold them:
    their owner is the complement of the high half of the hash, a negative number.
    """
    buckets = max(1, -(-(heads.agg(F.sum("head_size")).first()[0] or 0) // BUCKET_ELEMENTS))
    half = np.uint64(32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, first = np.unique(batch.column("node").to_numpy(), return_index=True)
            own = [np.frombuffer(batch.column("head")[i].as_py(), dtype=np.uint64) for i in first.tolist()]
            if not own:
                continue
            # The low half of a hash deals evenly, also where only the smallest hashes of each set come.
            elements, owners = np.concatenate(own), np.repeat(nodes, [len(x) for x in own])
            elements = elements << half | elements >> half
            order = np.argsort(elements)
            elements, owners = elements[order], owners[order]
            begins = np.flatnonzero(np.r_[True, elements[1:] != elements[:-1]])
            holders = np.minimum(np.diff(np.r_[begins, len(elements)]), 255).astype(np.uint8)
            settled = np.ones(len(elements), dtype=bool)
            settled[begins] = False
            done, counts = np.unique(owners[settled], return_counts=True)
            ranges = (elements[begins] >> half) * np.uint64(buckets) >> half
            # Only buckets that get something, so the pieces grow with the elements and not with batches times buckets.
            used = np.union1d(ranges, np.arange(min(buckets, len(done)), dtype=np.uint64))
            rows = []
            for i, a, b in zip(used.tolist(), np.searchsorted(ranges, used), np.searchsorted(ranges, used, "right"), strict=True):
                part, at = slice(a, b), slice(i, None, buckets)
                rows.append((i, _binary(elements[begins[part]].astype(np.uint32)), _short(owners[begins[part]]), _binary(holders[part]),
                             _short(done[at]), _binary(counts[at].astype(np.uint32))))
            yield _table(rows, ["bucket", "elements", "owners", "holders", "done", "counts"], [pa.int32()] + [pa.binary()] * 5)

    def count(table: pa.Table) -> pa.Table:
        def column(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
        elements, owners = column("elements", np.uint32), _long(b"".join(table["owners"].to_pylist()))
        order = np.argsort(elements)
        elements, owners, holders = elements[order], owners[order], column("holders", np.uint8)[order].astype(np.int64)
        begins = np.flatnonzero(np.r_[True, elements[1:] != elements[:-1]]) if len(elements) else np.zeros(0, np.int64)
        lengths = np.diff(np.r_[begins, len(elements)])
        differ = np.maximum.reduceat(owners, begins) != np.minimum.reduceat(owners, begins) if len(begins) else begins > 0
        held = np.add.reduceat(holders, begins) if len(begins) else begins
        known = np.maximum.reduceat(holders, begins) > 1 if len(begins) else differ
        found = owners[np.repeat(differ | known, lengths)]
        nodes = np.r_[found, _long(b"".join(table["done"].to_pylist()))]
        counts = np.r_[np.ones(len(found), np.int64), column("counts", np.uint32)]
        nodes, at = np.unique(nodes, return_inverse=True)
        usual = held > CROWD
        nodes = np.r_[nodes, ~elements[begins[usual]].astype(np.int64)]
        counts = np.r_[np.bincount(at, counts, minlength=len(nodes) - usual.sum()).astype(np.int64), held[usual]]
        # Packed again, so a set arrives in a few large rows and not in one from each bucket.
        parts = (nodes % buckets).astype(np.int32)
        order = np.argsort(parts, kind="stable")
        used, begins = np.unique(parts[order], return_index=True)
        own = np.split(order, begins[1:]) if len(order) else []
        return pa.table({"part": used, "nodes": pa.array([_binary(nodes[i]) for i in own], pa.binary()),
                         "counts": pa.array([_binary(counts[i]) for i in own], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        nodes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.int64) for c in ("nodes", "counts"))
        unique, at = np.unique(nodes, return_inverse=True)
        return pa.table({"owner": unique, "shared": np.bincount(at, counts, minlength=len(unique)).astype(np.int64)})

    dealt = heads.select("node", "head").mapInArrow(
        deal, "bucket int, elements binary, owners binary, holders binary, done binary, counts binary")
    return (dealt.groupBy("bucket").applyInArrow(count, "part int, nodes binary, counts binary")
            .groupBy("part").applyInArrow(add_up, "owner long, shared long"))


def _limited(df: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _outline(elements: np.ndarray) -> bytes:
    """A bit for every element; several may share one."""
    bits = np.zeros(OUTLINE_BITS, dtype=bool)
    bits[elements % np.uint64(OUTLINE_BITS)] = True
    return np.packbits(bits).tobytes()


def _sets(documents: DataFrame, text: str, size: int, similarity: int) -> DataFrame:
    """The whole set of each text with its outline and its head under the third order."""
    def list_sets(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for own in shingle_sets(batch.column(text), size):
            head = _misses(len(own), similarity) + 1
            rows.append((_binary(own), _outline(own), np.sort(words.mix(own ^ _ORDERS[1]))[:head].astype(np.int64)))
        kinds = (pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return {n: pa.array(v, k) for n, v, k in zip(("elements", "outline", "third"), zip(*rows, strict=True), kinds, strict=True)}

    return with_results(documents, "elements binary, outline binary, third array<long>", list_sets).drop(text)


def _usual_elements(shared: DataFrame) -> np.ndarray:
    """The high halves of the hashes of usual elements, sorted, from the result of `_shared_counts`."""
    usual, least = shared.where("owner < 0"), CROWD
    while usual.where(F.col("shared") > least).count() > USUAL_ELEMENTS:
        least *= 2
    found = usual.where(F.col("shared") > least).select("owner").toArrow()["owner"].to_numpy()
    return np.sort(~found).astype(np.uint32)


def _with_second_heads(sets: DataFrame, usual: np.ndarray, similarity: int) -> DataFrame:
    """The sets with their heads under the second order, which puts usual elements last.

    Heads are sorted.  Which elements count as usual decides how long the
    search takes, but any choice finds the same links.
    """
    def order(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        heads = []
        for elements in batch.column("elements").to_pylist():
            own = np.frombuffer(elements, dtype=np.uint64)
            halves = (own >> np.uint64(32)).astype(np.uint32)
            last = np.searchsorted(usual, halves, "right") > np.searchsorted(usual, halves)
            keys = words.mix(own ^ _ORDERS[0]) >> np.uint64(2) | last.astype(np.uint64) << np.uint64(62)
            heads.append(np.sort(keys)[:_misses(len(own), similarity) + 1].astype(np.int64))
        return {"second": pa.array(heads, pa.list_(pa.int64()))}

    return with_results(sets, "second array<long>", order)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(batch.column(c)[i].as_py(), dtype=np.uint64) for c in ("a_elements", "b_elements"))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def outlines_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that may be alike: a bit that only one set has stands for an element that the other lacks."""
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64).reshape(batch.num_rows, -1)
                    for c in ("a_outline", "b_outline"))
            n, m = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
            common = np.minimum(n - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                                m - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= similarity * (n + m - common)))

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for name in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns)), name)
        return pairs

    # Whole sets are fetched only for pairs that pass by their heads and outlines.
    near = (with_both(pairs, "third", "outline", "n").where(F.arrays_overlap("a_third", "b_third"))
            .select("a", "b", "a_outline", "b_outline", "a_n", "b_n").mapInArrow(outlines_fit, "a long, b long"))
    return (with_both(near, "elements").select("a", "b", "a_elements", "b_elements")
            .mapInArrow(compare, "a long, b long"))


def _may_match(similarity: int) -> Column:
    """Whether sets a and b are alike if they have in common all that the one with less shares with any other set."""
    common = F.least("a_shared", "b_shared")
    return 100 * common >= similarity * (F.col("a_n") + F.col("b_n") - common)


def _meeting(heads: DataFrame, similarity: int) -> DataFrame:
    """The head elements at which a set may be alike to one of another component, judged by all sets that meet there."""
    there = Window.partitionBy("element")
    for _ in range(2):  # Those that go the first time may have been the only ones of another component.
        common = F.least("shared", "most")
        heads = (heads.withColumns({"low": F.min("label").over(there), "high": F.max("label").over(there),
                                    "least": F.min("n").over(there), "most": F.max("shared").over(there)})
                 .where((F.col("low") < F.col("high"))
                        & (100 * common >= similarity * (F.col("n") + F.greatest("least", common) - common)))
                 .drop("low", "high", "least", "most"))
    return heads


def _links(sets: DataFrame, similarity: int) -> DataFrame:
    """Edges between similar sets, enough to connect every component."""
    heads = sets.select("node", "n", "shared", F.explode("second").alias("element"))
    best = F.max(F.struct(F.col("shared") / F.col("n"), "n", "node", "shared")).alias("pivot")
    pivots = (heads.groupBy("element").agg(best, F.count("*").alias("many")).where("many > 1")
              .select("element", F.col("pivot.node").alias("b"), F.col("pivot.n").alias("b_n"),
                      F.col("pivot.shared").alias("b_shared")))
    around = (heads.toDF("a", "a_n", "a_shared", "element").join(pivots, "element")
              .where((F.col("a") != F.col("b")) & _may_match(similarity)).select("a", "b").distinct())
    found = _alike(around, sets, similarity).checkpoint()
    parts = connected_components(sets.select("node"), found.toDF("src", "dst")).checkpoint()
    ranked = sets.select("node", "n", "shared", F.posexplode("second").alias("at", "element"))
    placed = ranked.withColumn("shared", F.least("shared", F.col("n") - F.col("at"))).drop("at").join(parts, "node")
    apart = (_meeting(placed, similarity).checkpoint()
             .join(sets.select("node", F.slice("second", 1, LEAD).alias("lead")), "node").checkpoint())
    left, right = (apart.select("element", *(F.col(c).alias(f"{side}{end}") for c, end in
                                             (("node", ""), ("n", "_n"), ("shared", "_shared"), ("label", "_label"),
                                              ("lead", "_lead"))))
                   for side in "ab")
    # Similar sets share many elements; a pair is made from the first of those that lead both heads, if there are any.
    once = F.col("element") == F.coalesce(F.array_min(F.array_intersect("a_lead", "b_lead")), "element")
    across = (left.join(right, "element").where((F.col("a_label") < F.col("b_label")) & _may_match(similarity) & once)
              .select("a", "b").distinct())
    return found.union(_alike(across, sets, similarity))


def _placed(documents: DataFrame, doc_id: str, text: str, size: int, similarity: int) -> DataFrame:
    """doc_id, text_key, n_shingles, component and component_id of every row; a text without words has no component."""
    spark = documents.sparkSession
    shared_dir(spark)
    rows = text_column(documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text")
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    path = run_dir(spark, "near-copies")
    _heads(keyed, "text", size, similarity).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    filled = measured.where("n_shingles > 0")
    distinct = filled.groupBy("node").agg(F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n"),
                                          F.max("needed").alias("needed"), F.max("head_size").alias("head_size"))
    able = (distinct.join(_shared_counts(filled), _owner("node") == F.col("owner")).where("shared >= needed")
            .select("node", "n", "text_key").checkpoint())
    texts = keyed.select("text_key", "text").join(_limited(able), "text_key")
    whole = _sets(texts, "text", size, similarity).dropDuplicates(["node"]).drop("text_key").checkpoint()
    shared = _shared_counts(whole.select("node", F.col("elements").alias("head"), F.col("n").alias("head_size"))).checkpoint()
    able = (whole.join(_limited(shared.where("owner >= 0")), _owner("node") == F.col("owner")).drop("owner")
            .where(100 * F.col("shared") >= similarity * F.col("n")))
    sets = _with_second_heads(able, _usual_elements(shared), similarity).checkpoint()
    links = _links(sets, similarity).toDF("src", "dst")
    joined = connected_components(sets.select("node"), links)
    ids = filled.groupBy("node").agg(F.min("doc_id").alias("least_id")).join(joined, "node", "left")
    lowest = ids.where("label is not null").groupBy("label").agg(F.min("least_id").alias("component_id"))
    named = ids.join(lowest, "label", "left").select("node", F.coalesce("label", "node").alias("component"),
                                                     F.coalesce("component_id", "least_id").alias("component_id"))
    return measured.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of every document row.

    Documents are linked when their common shingles are at least `similarity`
    hundredths of all their shingles; `component_id` is the smallest id among
    all that links connect.  Equal sets count as linked.  A text without words
    is linked with nothing.  Rows with a null id take part and get the
    component's smallest id, null if it has none; repeated rows are returned
    each.  Sets and shingles are told apart by 64-bit hashes.
    """
    return _placed(documents, doc_id, text, size, similarity).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                     similarity: int = SIMILARITY) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, and all rows without words.

    Rows are told apart by id and text, so of an id with several texts only the
    copies go.  A row without an id is kept if its group has none with one.
    """
    placed = _placed(documents, doc_id, text, size, similarity).where("component is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    groups = placed.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("many")).where("many > 1")
    copies = (placed.join(_limited(groups.checkpoint()), "component")
              .groupBy(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_text"), (order == F.col("first")).alias("kept"))
              .agg(F.count("*").alias("rows")).where("not kept or rows > 1").checkpoint())
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("copy_id")) & (F.xxhash64(F.col(f"`{text}`").cast("string")) == F.col("copy_text"))
    once = documents.join(_limited(copies.where("kept")), same, "left_semi").dropDuplicates([doc_id, text])
    return documents.join(_limited(copies), same, "left_anti").unionByName(once)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for small changes."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
