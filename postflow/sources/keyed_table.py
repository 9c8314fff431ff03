"""The keyed post table: versioned rows resolved to one row per key.

Writers add batches.  Every batch holds at most one row per key, already
resolved within the batch, and carries the order (`seq`) of the row it came
from.  Reading resolves across batches by key:

* plain columns come from the row with the greatest order;
* sticky columns keep the last non-null value, each with its own order,
  the way a wide-column store keeps a cell a later write leaves out.

A batch is written with `mode("overwrite")` into its own folder, so writing
the same batch again (a replayed micro-batch, a rerun job) changes nothing.
Deletes are kept as key lists and win over every version, whenever they
arrive.

Compaction folds the finished batches into the base: one row per key, laid out
in buckets by a hash of the key, in order of the key and with Bloom filters on
it.  Only buckets that the batches touch are written anew.  A small record then
names the current folder of every bucket and the batches that are folded in;
readers skip those and add all others.  So writers may go on during a
compaction, whatever they write, and a batch that is written again later counts
again.  If two jobs compact at once, one of them has worked in vain.  Replaced
folders stay for readers that have begun, and are removed some time later by the
job that made them.

Replacing a table starts a new generation beside the old one and then records
its number, which every reader of the path looks up.  No writer may be at work
while a table is replaced.
"""

import os
import re
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow import schemas
from postflow.sources.workspace import list_paths, remove_folder

#: Folders that the first compaction deals keys into; later ones keep the number.
BUCKETS = 16
#: Seconds that a replaced folder is kept for readers that have begun.
KEEP_SECONDS = 3600
#: A compaction: the folder of each bucket that holds rows and that of all deleted keys, and the batches and deletes in them
#: with their times of writing.
FOLDS = ("fold BIGINT, name STRING, buckets INT, homes MAP<INT, STRING>, deleted STRING, batches MAP<STRING, BIGINT>, "
         "deletes MAP<STRING, BIGINT>")


def _seq_col(c: str) -> str:
    return f"{c}__seq"


def resolve_latest(df: DataFrame, key: str, order: str, columns, sticky=()) -> DataFrame:
    """One row per `key`: each column from the row with the greatest `order`.

    A column in `sticky` instead takes its last non-null value; when `df`
    has a `<column>__seq` column that order is used for it.  The result has
    `key`, `order`, the columns, and `<column>__seq` for sticky columns.
    Uses one shuffle on `key`; partial aggregation merges repeated keys
    before the shuffle, so a hot key does not flood one task.
    """
    plain = [c for c in columns if c not in sticky]
    aggs = [F.max(F.struct(F.col(order).alias("o"), *[F.col(c) for c in plain])).alias("_latest")]
    for c in sticky:
        o = F.col(_seq_col(c)) if _seq_col(c) in df.columns else F.col(order)
        aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(o.alias("o"), F.col(c).alias("v")))).alias(f"_s_{c}")
        )
    g = df.groupBy(key).agg(*aggs)
    out = [F.col(key), F.col("_latest.o").alias(order)]
    for c in columns:
        if c in sticky:
            out.append(F.col(f"_s_{c}.v").alias(c))
        else:
            out.append(F.col(f"_latest.{c}").alias(c))
    out += [F.col(f"_s_{c}.o").alias(_seq_col(c)) for c in sticky]
    return g.select(*out)


class KeyedPostTable:
    """Post rows keyed by `id`, upserted in batches and read resolved."""

    def __init__(self, spark: SparkSession, path: str, sticky=("inReplyToStatusId",), order: str = "seq",
                 order_type: T.DataType = T.LongType(), buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.key = "id"
        self.order = order
        self.order_type = order_type
        self.columns = [c for c in schemas.POST_COLUMNS if c != "id"]
        self.sticky = tuple(sticky)
        self.buckets = buckets
        self._made: set[tuple[str, str, str]] = set()
        self._replaced: dict[tuple[str, str, str], float] = {}

    # layout -------------------------------------------------------------
    @property
    def _generations_path(self) -> str:
        return os.path.join(self.path, "generations")

    def generation(self) -> int:
        """How often the table was replaced."""
        if not self._readable(self._generations_path, "generation BIGINT"):
            return 0
        numbers = self.spark.read.schema("generation BIGINT").parquet(self._generations_path)
        return numbers.agg(F.max("generation")).first()[0] or 0

    def _folder(self, generation: int = None) -> str:
        generation = self.generation() if generation is None else generation
        return os.path.join(self.path, f"generation-{generation}") if generation else self.path

    def stored_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType()), T.StructField(self.order, self.order_type)]
        fields += [schemas.POST[c] for c in self.columns]
        fields += [T.StructField(_seq_col(c), self.order_type) for c in self.sticky]
        return T.StructType(fields)

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    # writes -------------------------------------------------------------
    def create(self, replace: bool = False) -> "KeyedPostTable":
        """Create the table if there is none; with `replace`, empty it for every reader of its path."""
        generation = self.generation() + int(replace)
        batches = os.path.join(self._folder(generation), "batches")
        if replace or not self._readable(batches, self.stored_schema()):
            empty = self.spark.createDataFrame([], self.stored_schema())
            empty.write.mode("overwrite").parquet(os.path.join(batches, "batch=_init"))
        if replace:
            self.spark.range(generation, generation + 1, 1, 1).toDF("generation").write.mode("append")\
                .parquet(self._generations_path)
        return self

    def upsert(self, rows: DataFrame, batch_id: str) -> None:
        """Merge post rows (with `seq`) into the table as batch `batch_id`."""
        resolved = resolve_latest(rows, self.key, self.order, self.columns, self.sticky)
        folder = self._folder()
        resolved.select(*self.stored_schema().fieldNames()).write.mode("overwrite").parquet(
            os.path.join(folder, "batches", f"batch={batch_id}"))
        self._made.add((folder, "batches", f"batch={batch_id}"))

    def delete(self, ids: DataFrame, batch_id: str) -> None:
        """Remove the keys in `ids` (column `id`) from every read."""
        ids.select(F.col(self.key).cast("string")).distinct().write.mode("overwrite").parquet(
            os.path.join(self._folder(), "deletes", f"batch={batch_id}")
        )

    # reads --------------------------------------------------------------
    def _readable(self, path: str, schema) -> bool:
        """Whether `path` holds a Parquet dataset; reading with a schema lists
        the files at once and fails when the path is missing."""
        try:
            self.spark.read.schema(schema).parquet(path)
            return True
        except AnalysisException:
            return False

    def deletes(self, folder: str = None) -> DataFrame | None:
        """Deleted keys with the `batch` that names them, null for folded ones, if there are any."""
        folder = folder or self._folder()
        fold = self._last_fold(folder)
        path, schema = os.path.join(folder, "deletes"), "id STRING, batch STRING"
        found = [self._unfolded(folder, "deletes", fold, self.spark.read.schema(schema).parquet(path))] if self._readable(path, schema) else []
        if fold and fold.deleted:
            found.append(self.spark.read.schema("id STRING").parquet(os.path.join(folder, "deleted", fold.deleted))
                         .withColumn("batch", F.lit(None).cast("string")))
        return reduce(DataFrame.unionByName, found) if found else None

    def _last_fold(self, folder: str):
        """The record of the last compaction, or None."""
        path = os.path.join(folder, "folds")
        if not self._readable(path, FOLDS):
            return None
        return self.spark.read.schema(FOLDS).parquet(path).orderBy(F.col("fold").desc(), F.col("name").desc()).first()

    def _finished(self, folder: str, kind: str) -> dict[str, int]:
        """The batches whose writer has left the success marker, with the time of that."""
        marked = list_paths(self.spark, os.path.join(folder, kind, "batch=*", "_SUCCESS"))
        return {re.search(r"/batch=([^/]*)/_SUCCESS$", path)[1]: written for path, written in marked.items()}

    def _base(self, folder: str, fold, buckets=None) -> DataFrame | None:
        """The folded rows, of some buckets or of all."""
        base = os.path.join(folder, "base")
        paths = [os.path.join(base, home, f"bucket={b}") for b, home in sorted(fold.homes.items())
                 if buckets is None or b in buckets] if fold else []
        if not paths:
            return None
        return self.spark.read.schema(self.stored_schema()).option("basePath", base).parquet(*paths)\
            .select(*self.stored_schema().fieldNames())

    def _fresh(self, folder: str, fold) -> DataFrame:
        """Rows of the batches that are not folded in, with their `batch`."""
        schema = self.stored_schema().add("batch", T.StringType())
        return self._unfolded(folder, "batches", fold, self.spark.read.schema(schema).parquet(os.path.join(folder, "batches")))

    def _unfolded(self, folder: str, kind: str, fold, rows: DataFrame) -> DataFrame:
        """Rows of batches that were written after the last compaction read them, or not read by it."""
        folded = fold[kind].items() & self._finished(folder, kind).items() if fold else ()
        return rows.where(~F.col("batch").isin([name for name, _ in folded])) if folded else rows

    def folds(self) -> int:
        """How often batches were folded in."""
        fold = self._last_fold(self._folder())
        return fold.fold if fold else 0

    def versions(self, folder: str = None) -> DataFrame:
        """Stored rows with the `batch` they came from, which is null for folded ones."""
        folder = folder or self._folder()
        fold = self._last_fold(folder)
        base, fresh = self._base(folder, fold), self._fresh(folder, fold)
        return fresh if base is None else base.withColumn("batch", F.lit(None).cast("string")).unionByName(fresh)

    def _resolve(self, base: DataFrame | None, fresh: DataFrame) -> DataFrame:
        """One row per key.  Only folded rows that the batches touch are resolved; joined to a few new keys, the
        others are neither shuffled nor sorted."""
        fresh = fresh.select(*self.stored_schema().fieldNames())
        if base is None:
            return resolve_latest(fresh, self.key, self.order, self.columns, self.sticky)
        keys = fresh.select(self.key).distinct()
        touched = resolve_latest(base.join(keys, self.key, "left_semi").unionByName(fresh),
                                 self.key, self.order, self.columns, self.sticky)
        return base.join(keys, self.key, "left_anti").unionByName(touched)

    def resolved(self, folder: str = None) -> DataFrame:
        """One row per key with its order columns (`seq`, `<col>__seq`)."""
        folder = folder or self._folder()
        fold = self._last_fold(folder)
        return self._without_deleted(folder, self._resolve(self._base(folder, fold), self._fresh(folder, fold)))

    def _without_deleted(self, folder: str, rows: DataFrame, batches=None) -> DataFrame:
        """Rows whose key no delete names, or none of the deletes in `batches`."""
        gone = self.deletes(folder)
        if gone is None:
            return rows
        gone = gone if batches is None else gone.where(F.col("batch").isNull() | F.col("batch").isin(list(batches)))
        return rows.join(gone.select(self.key), self.key, "left_anti")

    def changes(self, batches: list[str]) -> DataFrame:
        """What each of these batches did to the table: `batch`, `id` and the post `before` and `after` it.

        The batches and the deletes of the same names count as loaded one after
        the other in the given order, on top of the folded rows.  A post that
        is not stored is null; a post that stays the same gives no row.  Every
        id's versions are compared in one pass, of folded rows only those that
        the batches touch.
        """
        folder = self._folder()
        fold = self._last_fold(folder)
        place = F.create_map(*[F.lit(x) for i, name in enumerate(batches) for x in (name, i)])
        columns = self.stored_schema().fieldNames()
        rows = self._fresh(folder, fold).where(F.col("batch").isin(batches)).select(*columns, place[F.col("batch")].alias("place"))
        gone = self.deletes(folder)
        gone = self.spark.createDataFrame([], "id STRING, place INT") if gone is None else gone.select(
            self.key, F.when(F.col("batch").isin(batches), place[F.col("batch")]).otherwise(-1).alias("place"))
        base = self._base(folder, fold)
        if base is not None:
            keys = rows.select(self.key).union(gone.where("place >= 0").select(self.key)).distinct()
            rows = rows.unionByName(base.join(keys, self.key, "left_semi").withColumn("place", F.lit(-1)))
        plain = [c for c in self.columns if c not in self.sticky]
        row_parts = {"_row": F.struct(F.col(self.order).alias("o"), *plain)}
        row_parts |= {f"_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col(_seq_col(c)).alias("o"), F.col(c).alias("v"))) for c in self.sticky}
        parts = rows.select(self.key, "place", *[c.alias(n) for n, c in row_parts.items()], F.lit(False).alias("_gone"))
        parts = parts.unionByName(gone.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        steps = parts.groupBy(self.key, "place").agg(*[F.max(n).alias(n) for n in (*row_parts, "_gone")])
        in_order = Window.partitionBy(self.key).orderBy("place")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        state = steps.select(self.key, "place", *[F.max(n).over(so_far).alias(n) for n in (*row_parts, "_gone")])
        post = F.struct(F.col(self.key), *[(F.col(f"_{c}.v") if c in self.sticky else F.col(f"_row.{c}")).alias(c) for c in self.columns])
        state = state.withColumn("after", F.when(F.col("_row").isNotNull() & ~F.col("_gone"), post))
        changed = state.withColumn("before", F.lag("after").over(in_order)).where((F.col("place") >= 0) & ~F.col("before").eqNullSafe(F.col("after")))
        names = F.array(*[F.lit(name) for name in batches])
        return changed.select(F.get(names, "place").alias("batch"), self.key, "before", "after")

    def compact(self, path: str = None, keep_seconds: float = KEEP_SECONDS, batches: list[str] = None) -> "KeyedPostTable":
        """Fold all finished batches into the base, or only `batches`; or write the resolved rows as a new table at `path`.

        Each row keeps the order of its winning version and of each sticky
        value, so later upserts resolve against it exactly as against the full
        history, and deleted keys stay deleted.  Folders that this object wrote
        and that a compaction replaced `keep_seconds` ago or earlier are removed.
        """
        source = self._folder()
        columns = self.stored_schema().fieldNames()
        if path is not None:
            self.resolved(source).select(*columns).write.mode("overwrite").parquet(os.path.join(path, "batches", "batch=compacted"))
            gone = self.deletes(source)
            if gone is not None:
                gone.select(self.key).distinct().write.mode("overwrite").parquet(os.path.join(path, "deletes", "batch=compacted"))
            return KeyedPostTable(self.spark, path, sticky=self.sticky, order=self.order, order_type=self.order_type)

        last = self._last_fold(source)
        finished, deleted = (
            {name: written for name, written in self._finished(source, kind).items()
             if batches is None or name in batches or last and last[kind].get(name) == written} for kind in ("batches", "deletes"))
        buckets = last.buckets if last else self.buckets
        fresh = self._fresh(source, last).where(F.col("batch").isin(list(finished)))
        number = (last.fold if last else 0) + 1
        name = f"fold={number}-{uuid.uuid4().hex[:8]}"
        changed, gone = fresh.select(self.key), last.deleted if last else None
        if new := dict(deleted.items() - (last.deletes.items() if last else set())):
            every = self.deletes(source).where(F.col("batch").isNull() | F.col("batch").isin(list(new)))
            every.select(self.key).distinct().write.parquet(os.path.join(source, "deleted", name))
            changed, gone = changed.union(every.where("batch is not null").select(self.key)), name
        touched = {r.bucket for r in changed.select(self._bucket(buckets).alias("bucket")).distinct().collect()}
        homes = {b: home for b, home in (last.homes if last else {}).items() if b not in touched}
        if touched:
            target = os.path.join(source, "base", name)
            rows = self._without_deleted(source, self._resolve(self._base(source, last, touched), fresh), deleted)
            (rows.select(*columns, self._bucket(buckets).alias("bucket")).repartition(len(touched), "bucket")
             .sortWithinPartitions("bucket", self.key).write.partitionBy("bucket")
             .option(f"parquet.bloom.filter.enabled#{self.key}", "true")
             .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(target))
            filled = {int(re.search(r"bucket=(\d+)$", p)[1]) for p in list_paths(self.spark, os.path.join(target, "bucket=*"))}
            homes |= dict.fromkeys(filled, name)
            self._made |= {(source, os.path.join("base", name), f"bucket={b}") for b in filled}
        record = self.spark.createDataFrame([(number, name, buckets, homes, gone, finished, deleted)], FOLDS)
        # A folder of its own, since writers of one folder would remove each other's files.
        record.coalesce(1).write.parquet(os.path.join(source, "folds", f"record={name[5:]}"))
        self._remove_replaced(source, keep_seconds)
        return self

    def _remove_replaced(self, folder: str, keep_seconds: float) -> None:
        """Remove folders of this object that the last compaction, whosever it is, has no use for since `keep_seconds`."""
        fold, now = self._last_fold(folder), time.monotonic()
        folded = {f"batch={name}" for name, _ in fold.batches.items() & self._finished(folder, "batches").items()}
        used = {(os.path.join("base", home), f"bucket={b}") for b, home in fold.homes.items()}
        self._replaced = {made: self._replaced.get(made, now) for made in self._made if made[0] == folder
                          and (made[2] in folded if made[1] == "batches" else made[1:] not in used)}
        for made in [made for made, since in self._replaced.items() if now - since >= keep_seconds]:
            remove_folder(self.spark, os.path.join(*made))
            self._made.discard(made)

    def get(self, ids: list[str]) -> DataFrame:
        """The stored posts with these ids, from the buckets that can hold them.

        Within a bucket's files the filter on the key skips row groups by their Bloom filters.
        """
        folder = self._folder()
        fold = self._last_fold(folder)
        wanted = F.col(self.key).isin(list(ids))
        buckets = None
        if fold:
            keys = self.spark.createDataFrame([(i,) for i in ids], f"{self.key} STRING")
            buckets = {r[0] for r in keys.select(self._bucket(fold.buckets)).distinct().collect()}
        base = self._base(folder, fold, buckets)
        rows = self._resolve(None if base is None else base.where(wanted), self._fresh(folder, fold).where(wanted))
        return self._without_deleted(folder, rows).select(*schemas.POST_COLUMNS)

    def read(self) -> DataFrame:
        """The stored posts: one row per id, in the post record layout."""
        return self.resolved().select(*schemas.POST_COLUMNS)
