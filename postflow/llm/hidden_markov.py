"""Scores texts with a hidden Markov language model trained on the corpus itself.

Every word has its share of all training words.  Latent states, which stand for
the language or manner that a stretch of text is in, raise or lower the shares
of whole classes of words: each frequent word is a class, rare words share one
with those of the same ending.  Baum-Welch adds up the expected counts of
classes and state changes over all partitions; the scaled forward recursion
gives the exact probability of a text.

The corpus is first written as blocks of texts whose words are numbers in the
block's own vocabulary.  The blocks' vocabularies are summed by ranges of
hashes and each block gets the totals of its words back, so no task ever holds
the vocabulary of the corpus.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.columns import text_column
from postflow.sources.tables import table_path
from postflow.sources.workspace import run_dir

STATES = 5
#: Baum-Welch ends when a pass raises the mean log10 probability of a training word by less than this.
LEAST_GAIN = 1e-5
#: Words with at least this share of all words are classes of their own, so there are at most as many as its inverse.
FREQUENT = 1 / 4000
ENDINGS = 2048
FOLDS, HELD_OUT_FOLD = 7, 2
#: Vocabulary entries that one task sums at once.
RANGE_ENTRIES = 500_000
#: Bytes of text in a block; one text is never divided.
BLOCK_BYTES = 6 << 20
#: Words that are recursed over at once.
STEP_WORDS = 300_000
#: Steps after which probabilities are scaled; a word changes them by less than the number of all words, so they stay in range.
SCALED_STEPS = 8
END = np.uint64(1)


class Model(NamedTuple):
    """Start and change probabilities of the states, and how much each state raises each class."""

    start: np.ndarray
    change: np.ndarray
    lift: np.ndarray


class Texts(NamedTuple):
    """A block's texts as classes of words, end to end."""

    classes: np.ndarray
    bounds: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the model must not learn from a document; one without an id is held out."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def _blocks(documents: DataFrame) -> DataFrame:
    """Blocks of documents as numbers in a sorted vocabulary, with each entry's count in training texts and ending."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text"), words.SPACED, block_bytes=BLOCK_BYTES):
                rows = slice(block.first, block.first + block.texts)
                held = batch.column("held_out").to_numpy(zero_copy_only=False)[rows]
                hashes = np.insert(np.maximum(block.hashes, 2), block.bounds[1:], END)
                bounds = block.bounds + np.arange(block.texts + 1)
                last = block.data[block.ends - 1].astype(np.int64) if len(block.ends) else np.zeros(0, np.int64)
                before = np.where(block.ends - block.starts > 1, block.data[block.ends - 2], 0) if len(last) else last
                endings = np.insert((last * 251 + before) % ENDINGS, block.bounds[1:], 0).astype(np.uint16)
                known, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
                learnt = np.repeat(~held, np.diff(bounds))
                counts = np.bincount(numbers[learnt], minlength=len(known)).astype(np.uint32)
                values = [known, counts, endings[first], numbers.astype(np.uint32), bounds.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("doc_id").slice(block.first, block.texts).to_pylist()], pa.list_(pa.int64())),
                     pa.array([held.tolist()], pa.list_(pa.bool_())), pa.array([len(known)], pa.int64()),
                     pa.array([int(learnt.sum())], pa.int64()),
                     *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                    names=["ids", "held", "entries", "learnt", "hashes", "counts", "endings", "numbers", "bounds"])

    return documents.mapInArrow(encode, "ids array<long>, held array<boolean>, entries long, learnt long, hashes binary, "
                                        "counts binary, endings binary, numbers binary, bounds binary")


def _totals(blocks: DataFrame) -> tuple[DataFrame, int, int, np.ndarray]:
    """For each block the training counts of its words in all blocks.

    Also the number of training words and of distinct ones, and the hashes of frequent words in order.
    """
    sizes = blocks.agg(F.sum("entries"), F.sum("learnt")).first()
    ranges, size = max(1, -(-(sizes[0] or 0) // RANGE_ENTRIES)), sizes[1] or 0

    def deal(batches):
        for batch in batches:
            for block, hashes, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.uint32)
                part = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                own, begins = np.unique(part, return_index=True)
                pieces = list(zip(begins, np.append(begins[1:], len(part)), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(own)), pa.array(own.astype(np.int32)),
                     pa.array([hashes[a:b].tobytes() for a, b in pieces], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in pieces], pa.binary())],
                    names=["block", "range", "hashes", "counts"])

    def add(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        known, at = np.unique(np.concatenate(own), return_inverse=True)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        total = np.bincount(at, counts, minlength=len(known)).astype(np.int64)
        back = np.split(total[at], np.cumsum([len(x) for x in own])[:-1])
        n = table.num_rows
        return pa.table({"block": table["block"], "range": table["range"],
                         "totals": pa.array([x.tobytes() for x in back], pa.binary()),
                         "often": pa.array([known[total >= max(1, size * FREQUENT)].tobytes()] + [b""] * (n - 1), pa.binary()),
                         "distinct": pa.array([int((total > 0).sum())] + [0] * (n - 1))})

    dealt = blocks.select("block", "hashes", "counts").mapInArrow(
        deal, "block string, range int, hashes binary, counts binary")
    summed = dealt.groupBy("range").applyInArrow(
        add, "block string, range int, totals binary, often binary, distinct long").checkpoint()
    distinct = summed.agg(F.sum("distinct")).first()[0] or 0
    often = b"".join(r["often"] for r in summed.where("length(often) > 0").select("often").collect())
    frequent = np.sort(np.frombuffer(often or END.tobytes(), dtype=np.uint64))
    whole = (summed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "totals"))).alias("parts"))
             .select("block", F.col("parts.totals").alias("totals")))
    return whole, size, distinct, frequent


def _classed(blocks: DataFrame, size: int, distinct: int, frequent: np.ndarray) -> DataFrame:
    """Blocks of documents as classes of words, with each text's number of known words and its words' own probability."""
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                totals = np.frombuffer(b"".join(row["totals"]), np.int64)
                numbers, bounds = np.frombuffer(row["numbers"], np.uint32), np.frombuffer(row["bounds"], np.int64)
                classes = _classes(np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["endings"], np.uint16),
                                   totals, shared.value).astype(np.uint16)
                own = np.log10((totals + 1) / (size + distinct + 1))
                # All occurrences of a word in training texts add up to its count and the one by which that is raised.
                learnt = numbers[np.repeat(~np.array(row["held"], dtype=bool), np.diff(bounds))]
                mass = np.bincount(classes[learnt], 1 + 1 / totals[learnt], len(shared.value) + ENDINGS + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"]], pa.list_(pa.int64())), pa.array([row["held"]], pa.list_(pa.bool_())),
                     pa.array([classes[numbers].tobytes()], pa.binary()), pa.array([row["bounds"]], pa.binary()),
                     pa.array([np.add.reduceat((totals > 0)[numbers].astype(np.int64), bounds[:-1]).tolist()]),
                     pa.array([np.add.reduceat(own[numbers], bounds[:-1]).tolist()]), pa.array([mass.tobytes()], pa.binary())],
                    names=["ids", "held", "classes", "bounds", "known", "base", "mass"])

    return blocks.mapInArrow(classify, "ids array<long>, held array<boolean>, classes binary, bounds binary, "
                                       "known array<long>, base array<double>, mass binary")


def _classes(hashes: np.ndarray, endings: np.ndarray, totals: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each vocabulary entry; words that training texts lack are in the last one."""
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    own = frequent[at] == hashes
    return np.where(own, at, np.where(totals > 0, len(frequent) + endings, len(frequent) + ENDINGS))


def _batches(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of similar length together, longest first: their numbers and lengths."""
    lengths = np.diff(texts.bounds)
    order = np.argsort(-lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // STEP_WORDS
    for part in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
        if len(part):
            yield part, lengths[part]


def _forward(model: Model, texts: Texts, rows: np.ndarray, lengths: np.ndarray, keep: bool) -> tuple[np.ndarray, ...]:
    """Log probability of each text relative to its words' own shares; with `keep`, also the recursion behind it.

    That is the state probabilities up to each word (with a factor of its own), how much the states raise it, its class,
    and where each step begins.  There is a row for each state and a column for each word: all first words, then all second ones.
    """
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    begins = np.r_[0, np.cumsum(active)]
    step = np.repeat(np.arange(len(active)), active)
    seen = texts.classes[texts.bounds[rows][np.arange(begins[-1]) - begins[step]] + step]
    raised = np.ascontiguousarray(model.lift.T).take(seen, axis=1)
    change, logs = np.ascontiguousarray(model.change.T), np.zeros(len(rows))
    states = np.empty_like(raised)
    states[:, :active[0]] = model.start[:, None] * raised[:, :active[0]]
    before, at = states[:, :active[0]], begins.tolist()
    for t in range(1, len(active)):
        here, end = at[t], at[t + 1]
        now = states[:, here:end]
        np.matmul(change, before[:, :end - here], out=now)
        now *= raised[:, here:end]
        if t % SCALED_STEPS == 0:
            scale = np.add.reduce(now)
            now /= scale
            logs[:end - here] += np.log10(scale)
        before = now
    logs += np.log10(states[:, begins[lengths - 1] + np.arange(len(rows))].sum(axis=0))
    return (logs, states, raised, seen, begins) if keep else (logs,)


def expected_counts(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often texts are expected to begin in each state, to change between states and to show each class in each.

    Also their log probability, relative to their words' own shares.
    """
    total, start, change, shown = np.zeros(1), np.zeros_like(model.start), np.zeros_like(model.change), np.zeros_like(model.lift)
    for rows, lengths in _batches(texts):
        logs, states, after, seen, begins = _forward(model, texts, rows, lengths, keep=True)
        total += logs.sum()
        back, at = np.ones_like(states), begins.tolist()
        # `after` becomes the probability of each word and all that follow it.
        for t in range(len(at) - 2, -1, -1):
            here, end = at[t], at[t + 1]
            if t < len(at) - 2:
                np.matmul(model.change, after[:, end:at[t + 2]], out=back[:, here:here + at[t + 2] - end])
            now = after[:, here:end]
            now *= back[:, here:end]
            if t % SCALED_STEPS == 0:
                now /= np.add.reduce(now)
        back *= states
        whole = np.add.reduce(back)
        back /= whole
        states /= whole
        # Each word but the first of a text comes as many columns after the one before it as that one's step has.
        active = np.diff(begins)
        later = np.arange(active[0], begins[-1])
        change += states.take(later - np.repeat(active[:-1], active[1:]), axis=1) @ after[:, active[0]:].T
        start += back[:, :active[0]].sum(axis=1)
        for i, own in enumerate(back):
            shown[:, i] += np.bincount(seen, own, minlength=len(shown))
    return start, change * model.change, shown, total


def _updated(start: np.ndarray, change: np.ndarray, shown: np.ndarray, shares: np.ndarray) -> Model:
    """The model that fits expected counts, a little evened out; the last class, of unknown words, tells nothing."""
    change = change + 0.1
    by_state = (shown + 10 * shares[:, None]) / (shown.sum(axis=0) + 10)
    lift = by_state / np.maximum(shares, 1e-300)[:, None]
    lift[shares == 0] = 1
    lift[-1] = 1
    # Known words keep the probability that unknown ones leave them, in every state.
    if shares[-1] < 1:
        lift[:-1] /= (lift[:-1] * shares[:-1, None]).sum(axis=0) / shares[:-1].sum()
    return Model((start + 0.1) / (start + 0.1).sum(), change / change.sum(axis=1, keepdims=True), lift)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[dict, Texts]]:
    """One block after the other."""
    for i in range(batch.num_rows):
        row = batch.slice(i, 1).to_pylist()[0]
        yield row, Texts(np.frombuffer(row["classes"], np.uint16), np.frombuffer(row["bounds"], np.int64))


def _training(texts: Texts, held: list[bool]) -> Texts:
    kept = ~np.array(held, dtype=bool)
    lengths = np.diff(texts.bounds)
    return Texts(texts.classes[np.repeat(kept, lengths)], np.r_[0, np.cumsum(lengths[kept])])


def train(blocks: DataFrame, shares: np.ndarray, states: int = STATES) -> Model:
    """Baum-Welch over all training texts, until their probability stops rising."""
    rng = np.random.default_rng(7)
    noise = shares[:, None] * rng.gamma(2.0, 0.5, (len(shares), states)) * 1e4
    model = _updated(np.ones(states), np.eye(states) * 50 * states + 1, noise, shares)
    context = blocks.sparkSession.sparkContext

    def one_pass(model: Model) -> tuple[Model, float]:
        """The next model and the mean log probability of a word under this one."""
        shared = context.broadcast(model)

        def count(batches):
            sums = [*(np.zeros_like(x) for x in shared.value), np.zeros(1)]
            for batch in batches:
                for row, texts in _texts(batch):
                    found = expected_counts(shared.value, _training(texts, row["held"]))
                    for total, own in zip(sums, found, strict=True):
                        total += own
            flat = np.concatenate([x.ravel() for x in sums])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["at", "n"])

        total = np.zeros(sum(x.size for x in model) + 1)
        counted = blocks.select("held", "classes", "bounds").mapInArrow(count, "at long, n double")
        for row in counted.groupBy("at").agg(F.sum("n").alias("n")).collect():
            total[row["at"]] = row["n"]
        start, change, shown, logs = np.split(total, np.cumsum([x.size for x in model]))
        mean = float(logs[0] / max(1, shown.sum()))
        return _updated(start, change.reshape(states, states), shown.reshape(-1, states), shares), mean

    before, mean = -np.inf, None
    while mean is None or mean - before >= LEAST_GAIN:
        before = -np.inf if mean is None else mean
        model, mean = one_pass(model)
    return model


def _class_shares(blocks: DataFrame, classes: int) -> np.ndarray:
    """The probability that each class's words have together, each count raised by one; unknown words count as one."""
    def shares(batches):
        total = np.zeros(classes)
        for batch in batches:
            for mass in batch.column("mass").to_pylist():
                total += np.frombuffer(mass)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    out = np.zeros(classes)
    counted = blocks.select("mass").mapInArrow(shares, "at long, n double")
    for row in counted.groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[row["at"]] = row["n"]
    out[-1] = 1
    return out / out.sum()


def score_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", states: int = STATES) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document row.

    Tokens are words and one end per text, so a null or empty text has one.
    `base_score` is the log10 probability under the words' shares among
    training texts, each count raised by one and all unknown words taken as one;
    `score` is that under the model.  A third of all words may be in one text
    or group: blocks hold whole texts.  Documents of the held-out fold, and
    those without an id, are scored but not learnt from.  Ids are whole numbers.
    """
    spark = documents.sparkSession
    rows = text_column(documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")),
                       "text").withColumn("held_out", held_out())
    folder = run_dir(spark, "language-model")
    # Word numbers are mostly small and often the same, which zstd packs much tighter than the default.
    _blocks(rows).withColumn("block", F.uuid()).write.parquet(os.path.join(folder, "blocks"), compression="zstd")
    plain = spark.read.parquet(os.path.join(folder, "blocks"))
    totals, size, distinct, frequent = _totals(plain)
    _classed(plain.drop("entries", "learnt", "counts").join(totals, "block"), size, distinct, frequent).write.parquet(
        os.path.join(folder, "classes"), compression="zstd")
    blocks = spark.read.parquet(os.path.join(folder, "classes"))
    shared = spark.sparkContext.broadcast(train(blocks, _class_shares(blocks, len(frequent) + ENDINGS + 1), states))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _texts(batch):
                gains, base = np.zeros(len(row["ids"])), np.array(row["base"])
                for rows, lengths in _batches(texts):
                    gains[rows] = _forward(shared.value, texts, rows, lengths, keep=False)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()),
                     pa.array(np.diff(texts.bounds)), pa.array(row["known"], pa.int64()),
                     pa.array([size] * len(base), pa.int64()), pa.array(base), pa.array(base + gains)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is under a language model of the corpus."""
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")))
