"""Scoring documents with a class-based bigram model, after Brown and others.

Every word of the training texts belongs to a class learned by exchange clustering: a word moves to the
class that best predicts what stands beside it, until few move. The most frequent words are exchanged one
by one. Then Spark counts every other word's neighbours by class and moves all words at once, first those
of a lexicon of bounded size, then all the rest.

A word costs the probability of its class after the class of the word before, times its own share in the
class. As words before, those outside the lexicon count as one class, so no task needs the classes of all
words: a text's rare words are joined with the table of their counts and classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import held_out, most_frequent, read, text_slices
from bakehouse.session import materialize

# Words exchanged one by one, classes, and words whose counts and classes every task gets.
CLUSTERED = 1_000
CLASSES = 50
LEXICON = 100_000
# Other words are exchanged until fewer than this share of them move, at most so many times.
FEW, SWEEPS = 0.02, 4
# Added to a word's count within its class, and weight of a class's overall share in its transitions.
WORD_PRIOR = 0.5
CLASS_PRIOR = 5.0
SLICE_BYTES = 4 << 20
HASH_SEED = 42


@dataclass
class Tokens:
    """The words of some texts: distinct ones, and for each token its word and text."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        lines = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string())))
        coded = lines.flatten().dictionary_encode()
        word, cuts = coded.indices.to_numpy(), lines.offsets.to_numpy()
        text = np.repeat(np.arange(len(texts)), np.diff(cuts))
        real = pc.binary_length(coded.dictionary).to_numpy() > 0  # splitting leaves empty strings at a text's ends
        keep = real[word] if len(word) else np.zeros(0, bool)
        word, text = word[keep], text[keep]
        return cls(coded.dictionary, word, text, np.bincount(text, minlength=len(texts)))

    def pairs(self, unit: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units that follow each other, with an end before and after each text, and the text of each pair."""
        first = np.cumsum(self.counts) - self.counts
        units = np.insert(unit[self.word], np.append(first, len(self.word)), end)
        # The end of one text is the beginning of the next.
        return units[:-1], units[1:], np.repeat(np.arange(len(self.counts)), self.counts + 1)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_slices(batches, limit=SLICE_BYTES):
        tokens = Tokens.of(texts)
        counts = np.bincount(tokens.word, minlength=len(tokens.distinct))
        used = np.flatnonzero(counts)
        words = tokens.distinct.take(pa.array(used))
        yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(counts[used])], ["word", "n"])


def exchange_clusters(pairs: np.ndarray, movable: int, classes: int, sweeps: int = 12) -> np.ndarray:
    """A class for each unit, given how often units follow each other.

    The first ``movable`` units are dealt over ``classes`` classes in order of frequency and exchanged
    while that raises the likelihood of the pairs; each other unit has a class of its own.
    """
    fixed = len(pairs) - movable
    own = np.concatenate([np.arange(movable) % classes, classes + np.arange(fixed)])
    n = classes + fixed
    member = np.eye(n)[own]
    right, left = pairs @ member, pairs.T @ member  # a unit's pairs with each class after and before it
    table = member.T @ right

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            was, r, l, self_pairs = own[w], right[w].copy(), left[w].copy(), pairs[w, w]
            table[was] -= r
            table[:, was] -= l
            table[was, was] += self_pairs
            r[was] -= self_pairs
            l[was] -= self_pairs
            inner = table[:classes, :classes].diagonal()
            gain = (f(table[:classes] + r) - f(table[:classes])).sum(1) + (f(table[:, :classes].T + l) - f(table[:, :classes].T)).sum(1)
            gain -= f(inner + r[:classes]) + f(inner + l[:classes]) - f(inner) - f(inner + r[:classes] + l[:classes] + self_pairs)
            # Pairs with the word on the other side count for their classes wherever it goes.
            after, before = table[:classes].sum(1) + l[:classes], table[:, :classes].sum(0) + r[:classes]
            total = r.sum() + self_pairs, l.sum() + self_pairs
            gain -= f(after + total[0]) - f(after) + f(before + total[1]) - f(before)
            now = int(np.argmax(gain))
            if gain[now] <= gain[was] + 1e-9:
                now = int(was)
            table[now] += r
            table[:, now] += l
            table[now, now] += self_pairs
            if now != was:
                moved += 1
                own[w] = now
                for sums, with_w in ((right, pairs[:, w]), (left, pairs[w])):
                    sums[:, was] -= with_w
                    sums[:, now] += with_w
        if not moved:
            break
    return own


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def _added(table: np.ndarray, row: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What adding ``n`` to rows of a table adds to their information; equal additions are worked out once."""
    widest = n.max(initial=0) + 1
    pairs, place = np.unique(row * widest + n, return_inverse=True)
    line = (pairs // widest).astype(np.int64)
    return (_information(table[line] + (pairs % widest)[:, None]) - _information(table)[line])[place]


def best_classes(offsets: np.ndarray, context: np.ndarray, n: np.ndarray, tables: list[np.ndarray], sides: int) -> tuple[np.ndarray, int]:
    """The class of each word after one exchange for each of ``tables``, and how many words the last one moved.

    Word i stands ``n[k]`` times in context ``context[k]`` for k from ``offsets[i]`` to ``offsets[i + 1]``, each
    time in ``sides`` contexts. A table holds the counts of contexts by class before its exchange; those of the
    words themselves are part of all but the first.
    """
    words = len(offsets) - 1
    own, moved, first = np.zeros(words, np.int64), words, offsets[:-1]
    word, total = np.repeat(np.arange(words), np.diff(offsets)), np.add.reduceat(n, first) / sides if words else n
    for step, table in enumerate(tables):
        size = table.sum(0) / sides
        gain = np.add.reduceat(_added(table, context, n), first) - sides * _added(size[None], np.zeros(words, np.int64), total)
        if step:
            # A word's present class is judged without the word.
            here = table[context, own[word]]
            stay = np.add.reduceat(_information(here) - _information(here - n), first)
            stay -= sides * (_information(size[own]) - _information(size[own] - total))
            gain[np.arange(words), own] = stay + 1e-9
        was, own = own, gain.argmax(1)
        moved = int((own != was).sum()) if step else words
    return own, moved


def _exchanged(batches: Iterable[pa.RecordBatch], tables: list[np.ndarray], sides: int):
    """Slices of (key, contexts, counts) rows with the class of each word and the number of moved words."""
    for batch in batches:
        for begin in range(0, len(batch), 1_000):
            part = batch.slice(begin, 1_000)
            lists = part.column("contexts")
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            context, n = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.float64)
            yield part.column("key"), offsets, context, n, *best_classes(offsets, context, n, tables, sides)


def exchange_words(contexts: DataFrame, table: np.ndarray, sides: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Put words into classes by their contexts; all words move at once, until few do.

    ``contexts`` has a row (key, contexts, counts) for each word, ``table`` the counts of contexts by class of
    words that stay where they are. Returns (key, n, class), the table with all words, and the words of each class.
    """
    classes, tables = table.shape[1], [table]

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The cells of the table, then the words of each class, then the moved ones.
        cells = np.zeros(table.size + classes + 1)
        for _, offsets, context, n, own, moved in _exchanged(batches, tables, sides):
            cells[: table.size] += np.bincount(context * classes + np.repeat(own, np.diff(offsets)), n, table.size)
            cells[table.size : -1] += np.bincount(own, minlength=classes)
            cells[-1] += moved
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    for _ in range(SWEEPS):
        cells = np.zeros(table.size + classes + 1)
        for cell, n in contexts.mapInArrow(tally, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
            cells[cell] = n
        kinds, full = cells[table.size : -1], table + cells[: table.size].reshape(table.shape)
        if cells[-1] <= FEW * kinds.sum():
            break
        tables = [*tables, full]
    final = tables if len(tables) <= SWEEPS else tables[:-1]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, offsets, _, n, own, _ in _exchanged(batches, final, sides):
            total = (np.add.reduceat(n, offsets[:-1]) / sides).astype(np.int64)
            yield pa.RecordBatch.from_arrays([key, pa.array(total), pa.array(own.astype(np.int32))], ["key", "n", "class"])

    return contexts.mapInArrow(assign, "key long, n long, class int"), full, kinds


@dataclass
class ClassModel:
    """What a task needs to score texts: the lexicon with its counts and classes, and log10 probabilities.

    Rows of ``transition`` are what stands before: a class, a word outside the lexicon, or the beginning.
    Its columns are what follows: a class, or the end. ``unseen`` is the probability of a word without a count.
    """

    words: list[str]
    counts: np.ndarray
    word_class: np.ndarray
    transition: np.ndarray
    class_size: np.ndarray
    unseen: np.ndarray
    end_count: int
    tokens: int
    distinct: int


def _places(words: pa.Array, lexicon: list[str]) -> np.ndarray:
    return pc.fill_null(pc.index_in(words, value_set=pa.array(lexicon, pa.large_string())), -1).to_numpy().astype(np.int64)


def _keys(words: pa.Array) -> np.ndarray:
    """The XXH64 hashes of words."""
    return np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in words.view(pa.large_binary()).to_pylist()], np.uint64).view(np.int64)


def _spread(cells: DataFrame) -> DataFrame:
    """The rows by key over all shuffle partitions: exchanging words takes long for the size of the rows."""
    return cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")


def _contexts(cells: DataFrame, *keys: str) -> DataFrame:
    """One row for each word with the lists of its contexts and their counts."""
    return cells.groupBy(*keys).agg(F.collect_list("context").alias("contexts"), F.collect_list("n").alias("counts"))


def _head_classes(texts: DataFrame, heads: list[str], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the most frequent words, and their counts by the classes before and after them.

    All other words together, and the end, have classes of their own.
    """
    units = len(heads) + 2

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(part)
            place = _places(tokens.distinct, heads)
            before, after, _ = tokens.pairs(np.where(place < 0, units - 2, place), units - 1)
            pairs, n = np.unique(before * units + after, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    pairs = np.zeros(units * units)
    for row in texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[row["pair"]] = row["n"]
    pairs = pairs.reshape(units, units)
    own = exchange_clusters(pairs, len(heads), classes)
    member = np.eye(classes + 2)[own]
    sides = np.concatenate([member.T @ pairs, member.T @ pairs.T])
    return own[:-2], sides[:, :-2] @ member[:-2, :classes]


def _lexicon_classes(texts: DataFrame, lexicon: list[str], classes: int) -> np.ndarray:
    """The class of every word of the lexicon."""
    clustered = min(CLUSTERED, len(lexicon))
    head_class, table = _head_classes(texts, lexicon[:clustered], classes)
    states = classes + 2
    class_of = np.concatenate([head_class, np.full(len(lexicon) - clustered, classes), [classes, classes + 1]])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(part)
            place = _places(tokens.distinct, lexicon)
            before, after, _ = tokens.pairs(np.where(place < 0, len(lexicon), place), len(lexicon) + 1)
            movable = lambda unit: (unit >= clustered) & (unit < len(lexicon))
            left, right = movable(after), movable(before)
            cells = np.concatenate([after[left] * 2 * states + class_of[before[left]], (before[right] * 2 + 1) * states + class_of[after[right]]])
            cells, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    cells = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    key, context = F.expr(f"cell div {2 * states}"), (F.col("cell") % (2 * states)).cast("int")
    cells = _spread(cells.select(key.alias("key"), context.alias("context"), "n"))
    found, _, _ = exchange_words(materialize(_contexts(cells, "key")), table, 2)
    word_class = class_of[: len(lexicon)]
    for row in found.select("key", "class").toLocalIterator():
        word_class[row["key"]] = row["class"]
    return word_class


def fit_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a ``text`` column, and the table (key, n, class) of the words outside the lexicon.

    Keys are XXH64 hashes. The lexicon and the pairs of classes have a fixed largest size; all else stays distributed.
    """
    counts = materialize(texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    frequent = sorted(most_frequent(counts, LEXICON).collect(), key=lambda row: (-row["n"], row["word"]))
    lexicon = [row["word"] for row in frequent]
    classes = max(1, min(CLASSES, CLUSTERED, len(lexicon)))
    word_class = _lexicon_classes(texts, lexicon, classes)
    class_of = np.append(word_class, [classes, classes + 1])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["rare", "key", "context", "n"]
        known = np.zeros((classes + 2) ** 2, np.int64)
        for _, part in text_slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(part)
            place = _places(tokens.distinct, lexicon)
            rare = np.flatnonzero(place < 0)
            # Rare words are numbered after the lexicon and the end.
            place[rare] = len(lexicon) + 2 + np.arange(len(rare))
            before, after, _ = tokens.pairs(place, len(lexicon) + 1)
            before, seldom = class_of[np.where(before > len(lexicon) + 1, len(lexicon), before)], after > len(lexicon) + 1
            known += np.bincount(class_of[after[~seldom]] * (classes + 2) + before[~seldom], minlength=len(known))
            cells, n = np.unique((after[seldom] - len(lexicon) - 2) * (classes + 2) + before[seldom], return_counts=True)
            keys = _keys(tokens.distinct.take(pa.array(rare)))[cells // (classes + 2)]
            columns = [np.ones(len(n), bool), keys, (cells % (classes + 2)).astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)
        used = np.flatnonzero(known)
        columns = [np.zeros(len(used), bool), used // (classes + 2), (used % (classes + 2)).astype(np.int32), known[used]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    # No rare word has many rows, so they are sent to their places without being summed first.
    cells = _spread(texts.mapInArrow(count, "rare boolean, key long, context int, n long"))
    seen = materialize(_contexts(cells.groupBy("key", "rare", "context").agg(F.sum("n").alias("n")), "key", "rare"))
    table = np.zeros((classes + 2, classes + 2))
    for row in seen.filter("not rare").collect():
        table[row["contexts"], row["key"]] = row["counts"]
    ends = table[:, -1:]
    rare, table, kinds = exchange_words(seen.filter("rare").drop("rare"), table[:, :classes], 1)

    size = table.sum(0) + WORD_PRIOR * (kinds + np.bincount(word_class, minlength=classes) + 1)
    table = np.concatenate([table, ends], 1)
    share = (table.sum(0) + 1) / (table.sum() + classes + 1)
    chance = (table + CLASS_PRIOR * share) / (table.sum(1, keepdims=True) + CLASS_PRIOR)
    total = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    end_count = int(ends.sum())
    model = ClassModel(
        words=lexicon,
        counts=np.array([row["n"] for row in frequent], np.float64),
        word_class=word_class,
        transition=np.log10(chance),
        class_size=np.log10(size),
        unseen=np.log10(chance[:, :classes] @ (WORD_PRIOR / size)),
        end_count=end_count,
        tokens=total["n"] + end_count,
        distinct=total["words"] + bool(end_count),
    )
    return model, rare


def _scorer(model: ClassModel):
    base_size = np.log10(model.tokens + model.distinct + 1)
    classes = len(model.class_size)
    # A word outside the lexicon gets nothing here; the end is alone in its class.
    class_of = np.append(model.word_class, [classes, classes + 1])
    share = np.append(np.log10(model.counts + WORD_PRIOR) - model.class_size[model.word_class], [0, 0])
    transition = np.insert(model.transition, classes, 0, axis=1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for rows, texts in text_slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(texts)
            place = _places(tokens.distinct, model.words)
            known, n = place >= 0, len(texts)
            before, after, text = tokens.pairs(np.where(known, place, len(model.words)), len(model.words) + 1)
            before = class_of[before]
            total = np.bincount(text, transition[before, class_of[after]] + share[after], n)
            base = np.bincount(tokens.text, np.where(known, np.log10(np.append(model.counts, 0)[place] + 1), 0)[tokens.word], n)
            base = base + np.log10(model.end_count + 1) - base_size * (tokens.counts + 1)
            # Words outside the lexicon are left to the join, by hash, with the class before them.
            rare = np.flatnonzero(~known)
            keys = np.zeros(len(known), np.int64)
            keys[rare] = _keys(tokens.distinct.take(pa.array(rare)))
            is_rare = ~known[tokens.word]
            cuts = pa.array(np.append(0, np.cumsum(np.bincount(tokens.text[is_rare], minlength=n))).astype(np.int32))
            lists = [keys[tokens.word[is_rare]], before[after == len(model.words)].astype(np.int8)]
            n_known = np.bincount(tokens.text, known[tokens.word], n).astype(np.int64) + (model.end_count > 0)
            columns = [np.arange(row, row + n), tokens.counts + 1, n_known, base, total]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), *map(pa.array, columns), *(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in lists)],
                ["id", "row", "n_tokens", "n_known", "base", "total", "rare", "before"],
            )
            row += n

    return score


def _rare_chances(spark: SparkSession, model: ClassModel) -> DataFrame:
    """Log10 probability of each class (-1: of a word never seen) after each, less the size of the class."""
    sized = np.column_stack([model.transition[:, :-1] - model.class_size, model.unseen])
    rows = [(h, c if c < len(model.class_size) else -1, float(x)) for h, line in enumerate(sized) for c, x in enumerate(line)]
    return spark.createDataFrame(rows, "before byte, class int, chance double")


def class_scores(docs: DataFrame, model: ClassModel, rare_words: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A document's tokens are its white-space separated words, ASCII letters in lower case, and an end.
    ``base_score`` is its log10 probability under smoothed word counts, ``score`` under the class
    model. Null and empty texts are an end alone; repeated rows are scored each on its own.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, row long, n_tokens long, n_known long, base double, total double, rare array<long>, before array<byte>"
    scored = materialize(texts.mapInArrow(_scorer(model), schema))
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("before").alias("before"))))
    rare = rare.join(rare_words, "key", "left").withColumn("class", F.coalesce("class", F.lit(-1)))
    rare = rare.join(F.broadcast(_rare_chances(docs.sparkSession, model)), ["before", "class"])
    rest = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
        F.sum(F.col("chance") + F.coalesce(F.log10(F.col("n") + WORD_PRIOR), F.lit(0))).alias("more"),
        F.count("n").alias("more_known"),
    )
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rare", "before").join(rest, "row", "left").select(
        "id", "n_tokens", add("n_known", "more_known").alias("n_known"), add("base", "more_base").alias("base_score"), add("total", "more").alias("score")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of those outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model, rare_words = fit_class_model(docs.filter(~held_out("doc_id", 7, 2)).select("text"))
    return class_scores(docs, model, rare_words).select(
        F.col("id").alias("doc_id"),
        held_out("id", 7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
