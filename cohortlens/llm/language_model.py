"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant, in which the word after it is drawn.  All restaurants share one parent
over the whole vocabulary, which backs off to equal chances; words never seen share one place in it.
How customers sit is sampled by Gibbs sweeps, each from the seating that the one before left: all parties
draw their tables at once, given where the others sat.  The predictive probabilities are averaged
over the samples.

Pairs and words are dealt evenly over cells by their hashes, so no cell gets all pairs of a frequent word.
Each sweep seats the pairs of every cell, sends their tables to the cells of the words, and sends the words'
new counts back.  The cells are Spark tables of packed arrays that grow with the training texts.  A pair
seen once always has one table, so only repeated pairs are seated anew.  The ``KNOWN`` most frequent words
and pairs are also held in memory, which spares most tokens of a text the way to a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents, packed, unpacked, written
from cohortlens.llm.words import WHITESPACE, chunks, mix, split
from cohortlens.session import drop_own_table, fresh_run_dir

#: Bound on the words, and on the pairs of them, whose values every task holds.
KNOWN = 1 << 18
#: Stands for the end of a text.
END = np.uint64(1)
#: Pairs and words are dealt over this many cells, and one more for so many words of text.
CELLS, CELL_TOKENS = 8, 1 << 22
#: Rows of packed arrays: what they hold, whose they are, and which cell or part of the texts they come from.
BLOCK = "kind string, cell bigint, source bigint, arrays array<binary>"
PAIRS = "previous bigint, word bigint, count bigint, tables double"
#: Lets Spark drop the shuffle files of a query as soon as it has ended; its table is written by then.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Words gathered in a task before their counts are passed on.
GATHERED = 1 << 21
#: One text in so many is held out.
FOLDS, HELD_OUT = 7, 2
STRENGTH = 1.0
SWEEPS, BURN_IN = 12, 4
#: Parties of up to this many customers are seated in one exact draw.
EXACT = 256


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of pieces of texts, ``END`` after each text, with each text's first position."""
    for at, data, offsets in chunks(texts):
        words = split(data, offsets, WHITESPACE)
        yield at, np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, added up over as many texts as memory allows."""
    words, counts, new = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        all_words, index = np.unique(np.concatenate([words, *(w for w, _ in new)]), return_inverse=True)
        return all_words, np.bincount(index, np.concatenate([counts, *(c for _, c in new)]), len(all_words)).astype(np.int64)

    for batch in batches:
        for _, tokens, _ in _tokens(batch.column("text")):
            new.append(np.unique(tokens, return_counts=True))
            if sum(len(w) for w, _ in new) > GATHERED:
                (words, counts), new = merged(), []
                if len(words) > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])
                    words, counts = words[:0], counts[:0]
    words, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (a 64-bit hash) occurs in the texts of ``docs``; ends of texts count as a word."""
    return docs.select("text").mapInArrow(_count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


class Hashes:
    """Sorted 64-bit hashes that are looked up from where their first bits begin."""

    def __init__(self, values: np.ndarray) -> None:
        bits = max(1, len(values).bit_length() + 1)
        self.values, self.shift = values, np.uint64(64 - bits)
        self.first = np.searchsorted(values >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted hash, -1 if it is missing."""
        found = np.full(len(wanted), -1)
        slot = (wanted >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            same = self.values[at] == wanted[left]
            found[left[same]] = at[same]
            more = ~same & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        return found


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal 64-bit hashes together, and where each new one starts in it.

    Hashes are sorted by their last bits with the row number behind them, which is several times
    faster than sorting rows; the few that agree in these bits alone are put right afterwards.
    """
    bits = np.uint64(max(1, len(keys).bit_length()))
    both = np.sort((keys << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (both & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    both >>= bits
    last, ordered = both, keys[order]
    for value in np.unique(last[1:][(last[1:] == last[:-1]) & (ordered[1:] != ordered[:-1])]):
        rows = slice(*np.searchsorted(last, [value, value + np.uint64(1)]))
        order[rows] = order[rows][np.argsort(ordered[rows], kind="stable")]
        ordered[rows] = keys[order[rows]]
    return order, np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]))


@dataclass
class Vocabulary:
    """The most frequent words, sorted by hash, with counts, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    @cached_property
    def index(self) -> Hashes:
        """Where each frequent word is."""
        return Hashes(self.words)

    def code(self, tokens: np.ndarray) -> np.ndarray:
        """A short number for each frequent word, and the hash of any other."""
        index = self.index.find(tokens)
        return np.where(index >= 0, index, tokens.view(np.int64))

    def has(self, code: Column) -> Column:
        """Whether a code stands for a frequent word."""
        return (code >= 0) & (code < len(self.words))

    def pairs(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``_tokens`` with the codes of the word before each token and of the token; a text starts after an end."""
        end = self.code(np.array([END]))[0]
        for at, tokens, first in _tokens(texts):
            word = self.code(tokens)
            previous = np.roll(word, 1)
            previous[first[:-1]] = end
            yield at, tokens, first, previous, word


def _key(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for a pair of codes."""
    return mix(mix(previous.view(np.uint64)) + word.view(np.uint64))


def _frequent(counts: DataFrame) -> tuple[Column, list]:
    """A condition for at most ``KNOWN`` most frequent rows, found without a sort, and the sizes of all rows."""
    size = F.floor(F.log2("count") * 8)
    sizes = sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("types"), F.sum("count").alias("tokens")).collect(), reverse=True)
    least, held = None, 0
    for row in sizes:
        held += row["types"]
        if held > KNOWN:
            break
        least = row["size"]
    return size >= least if least is not None else F.lit(False), sizes


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Pick the frequent words from a table of counts."""
    frequent, sizes = _frequent(counts)
    table = counts.filter(frequent).toArrow()
    words, amounts = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(words)
    return Vocabulary(words[order], amounts[order], sum(r["tokens"] for r in sizes), sum(r["types"] for r in sizes))


def _cell(key: np.ndarray, cells: int) -> np.ndarray:
    """The cell, out of ``cells``, that keeps a hash of ``_key``."""
    return ((key >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)


def _home(word: np.ndarray, cells: int) -> np.ndarray:
    """The cell that keeps a word."""
    return _cell(mix(word.view(np.uint64)), cells)


def _by_cell(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by cell, and where each cell starts and ends in it."""
    return (np.argsort(cell.astype(np.uint16) if cells < 1 << 16 else cell, kind="stable"),
            np.append(0, np.cumsum(np.bincount(cell, minlength=cells))))


def _blocks(rows: Iterable[tuple[str, int, int, list[np.ndarray]]]) -> pa.RecordBatch:
    """Rows of ``BLOCK``: what is held, for which cell, from which one, and the arrays themselves."""
    kinds, cells, sources, arrays = [list(x) for x in zip(*rows, strict=True)] or [[]] * 4
    return pa.RecordBatch.from_arrays([
        pa.array(kinds, pa.string()), pa.array(cells, pa.int64()), pa.array(sources, pa.int64()),
        pa.array([[packed(x) for x in a] for a in arrays], pa.list_(pa.binary()))], ["kind", "cell", "source", "arrays"])


class Held:
    """The blocks of one cell by kind, in the order of their sources."""

    def __init__(self, table: pa.Table) -> None:
        self.cell = table["cell"][0].as_py()
        self.rows: dict[str, list[tuple[int, list]]] = {}
        for kind, source, arrays in sorted(zip(*(table[c].to_pylist() for c in ("kind", "source", "arrays")), strict=True), key=lambda r: r[:2]):
            self.rows.setdefault(kind, []).append((source, arrays))

    def each(self, kind: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Source and arrays of every block of a kind, unpacked one by one."""
        for source, arrays in self.rows.get(kind, []):
            yield source, [unpacked(a) for a in arrays]

    def joined(self, kind: str, *types: type) -> list[np.ndarray]:
        """The arrays of all blocks of a kind, each joined to one; ``types`` are those of the arrays."""
        return [np.concatenate([np.zeros(0, t), *x]) for t, x in zip(types, list(zip(*(a for _, a in self.each(kind)), strict=True)) or [()] * len(types),
                                                                     strict=True)]


def _in_cells(blocks: DataFrame, act: Callable[[Held], Iterable[tuple]]) -> DataFrame:
    """New blocks made by ``act`` from all blocks of each cell."""
    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_blocks(act(Held(table)))])

    return blocks.groupBy("cell").applyInArrow(run, BLOCK)


def _slices(kind: str, source: int, ends: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """One block for each cell that owns a part of ``arrays``, which ``ends`` cuts by cell."""
    for cell in np.flatnonzero(np.diff(ends)).tolist():
        yield kind, cell, source, [x[ends[cell]:ends[cell + 1]] for x in arrays]


def pair_counts(docs: DataFrame, known: Vocabulary, cells: int) -> DataFrame:
    """How often each word follows each other in parts of the texts, as blocks for the cells of the pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> pa.RecordBatch:
            previous, word = (np.concatenate(x) for x in zip(*held, strict=True))
            key = _key(previous, word)
            order, start = _grouped(key)
            at, counts = order[start], np.diff(start, append=len(order)).astype(np.int32)
            order, ends = _by_cell(_cell(key[at], cells), cells)
            at = at[order]
            return _blocks(_slices("counts", 0, ends, previous[at], word[at], counts[order]))

        for batch in batches:
            for _, _, _, previous, word in known.pairs(batch.column("text")):
                held.append((previous, word))
                size += len(word)
                if size > GATHERED:
                    yield added()
                    held, size = [], 0
        if held:
            yield added()

    return docs.select("text").mapInArrow(count, BLOCK)


def _ways(discount: float) -> np.ndarray:
    """Log of the weight of all ways to seat n customers at t tables, for n and t up to ``EXACT``.

    The next customer opens a table or joins one of t with weight n - ``discount`` * t, so each
    row follows from the one before (generalised Stirling numbers).
    """
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(1, EXACT + 1)
    with np.errstate(divide="ignore"):
        for n in range(1, EXACT):
            ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], ways[n, 1:] + np.log(np.maximum(n - discount * tables, 0)))
    return ways


def _large_parties(customers: np.ndarray, rest: np.ndarray, chance: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of large parties, from the saddle point of the distribution that ``seat`` draws from.

    Tables open like a Poisson process of rate ``opened`` whose tables have sizes with generating function
    (1 - (1 - z)**discount) / discount; z is where they are expected to seat all customers.
    """
    low, high = np.full(len(customers), -700.0), np.zeros(len(customers))
    for _ in range(60):
        free = (low + high) / 2  # log(1 - z)
        opened = rest * chance / (1 - chance * -np.expm1(discount * free))
        few = -np.expm1(free) * np.exp((discount - 1) * free) * opened < customers
        low, high = np.where(few, low, free), np.where(few, free, high)
    z, left = -np.expm1(free), np.exp(free)
    sizes = -np.expm1(discount * free) / discount
    slope = left ** (discount - 1) / sizes
    mean = opened * sizes
    spread = 1 / (1 + slope / (1 / z + (1 - discount) / left - slope))
    chosen = np.clip(1 - spread, 1e-3, 1)
    return np.minimum(customers, 1 + random.binomial(np.rint(mean / chosen).astype(np.int64), chosen))


def seat(customers: np.ndarray, tables: np.ndarray, room: np.ndarray, chance: np.ndarray, discount: float, ways: np.ndarray,
         random: np.random.Generator) -> np.ndarray:
    """One Gibbs step: draw the number of tables of each dish given how all other customers sit.

    A dish's ``customers`` sit at ``tables`` of the ``room`` tables in their restaurant; ``chance`` is the
    parent's for the dish.  Its tables leave the room and a new number is drawn from its whole conditional
    distribution, whatever the sizes of the tables.  Beyond ``EXACT`` customers its limit is drawn from.
    """
    rest = STRENGTH + discount * np.maximum(room - tables, 0)
    drawn = np.minimum(customers, 1).astype(np.float64)
    seated = np.minimum(customers, EXACT).astype(np.int64)
    order = np.argsort(seated, kind="stable")
    sizes, first = np.unique(seated[order], return_index=True)
    for n, rows in zip(sizes.tolist(), np.split(order, first[1:]), strict=True):
        if n < 2:
            continue
        for at in np.array_split(rows, 1 + len(rows) * n // GATHERED):
            opened = np.log((rest[at, None] + discount * np.arange(n)) * chance[at, None]).cumsum(axis=1)
            weights = opened + ways[n, 1:n + 1]
            total = np.exp(weights - weights.max(axis=1, keepdims=True)).cumsum(axis=1)
            drawn[at] = 1 + (total[:, :-1] < random.random(len(at))[:, None] * total[:, -1:]).sum(axis=1)
    large = customers > EXACT
    drawn[large] = _large_parties(customers[large], rest[large], chance[large], discount, random)
    return drawn


def _discount(ones: int, twos: int) -> float:
    """The usual estimate of a discount from how many counts are one and two."""
    return min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))


def _add_pairs(held: Held, cells: int, most: int) -> Iterator[tuple]:
    """Add up the counts of a cell's pairs and tell the cells of their words about them.

    Pairs that repeat come first, and so do the words in them: only these take part in the sweeps.
    The ``most`` frequent pairs are also listed apart.
    """
    previous, word, count = held.joined("counts", np.int64, np.int64, np.int32)
    order, start = _grouped(_key(previous, word))
    previous, word, count = previous[order[start]], word[order[start]], np.add.reduceat(count[order], start, dtype=np.int64)
    del order, start
    repeated = count > 1

    both = np.concatenate([previous, word])
    order, start = _grouped(mix(both.view(np.uint64)))
    words, at = both[order[start]], np.empty(len(both), np.int64)
    ordered, rank = np.argsort(words), np.empty(len(words), np.int64)
    words, rank[ordered] = words[ordered], np.arange(len(words))
    at[order] = np.repeat(rank, np.diff(start, append=len(order)))
    single = np.ones(len(words), bool)
    single[at[np.concatenate([repeated, repeated])]] = False
    home = _home(words, cells)
    order, ends = _by_cell(home + cells * single, 2 * cells)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    words, many = words[order], int(ends[cells])
    ends, rest = ends[:cells + 1], ends[cells:] - many
    pair = place[at[:len(word)]] << 32 | place[at[len(word):]]
    order = np.argsort(pair[repeated])
    pair, count, often = np.concatenate([pair[repeated][order], np.sort(pair[~repeated])]), count[repeated][order], len(order)
    before, after = (pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32)
    top = np.argsort(-count, kind="stable")[:most]
    once = [np.bincount(x[often:], minlength=len(words)) for x in (before, after)]
    first = [np.bincount(x[:often], minlength=many) for x in (before, after)]

    yield "pairs", held.cell, 0, [words, before, after]
    yield "seats", held.cell, 0, [before[:often], after[:often], count, ends]
    yield "tables", held.cell, 0, [np.ones(often, np.int64), np.zeros(often, np.int64)]
    yield "sizes", held.cell, 0, [np.array([len(pair) - often, (count == 2).sum()])]
    yield "frequent", held.cell, 0, [words[before[top]], words[after[top]], count[top], top]
    yield from _slices("repeated", held.cell, ends, words[:many], *(x[:many] for x in once))
    yield from _slices("single", held.cell, rest, words[many:], *(x[many:] for x in once))
    yield from _slices("sums", held.cell, ends, *first)


def _open_words(held: Held) -> Iterator[tuple]:
    """The words of a cell with the tables of pairs seen once, and where other cells' words are among them."""
    words, count = held.joined("words", np.int64, np.int64)
    order = np.argsort(words)
    words, count = words[order], count[order]
    once = np.zeros((2, len(words)), np.int64)
    for kind in ("repeated", "single"):
        for source, (asked, *tables) in held.each(kind):
            at = np.searchsorted(words, asked)
            once[:, at] += tables
            yield f"{kind}_at", held.cell, source, [at.astype(np.int32)]
    yield "names", held.cell, 0, [words, count]
    yield "once", held.cell, 0, [*once]


@dataclass
class Hall:
    """The parent restaurant as a whole: customers, tables, discount and number of words."""

    customers: float
    tables: float
    discount: float
    types: int

    def chance(self, sent: np.ndarray | float, tables: np.ndarray | float) -> np.ndarray | float:
        """Chance of a word that was ``sent`` so many customers at ``tables`` tables."""
        share = (STRENGTH + self.discount * self.tables) / (self.types + 1)
        return (sent - self.discount * tables + share) / (STRENGTH + self.customers)


def _sit(held: Held, hall: Hall, sweep: int, discount: float, ways: np.ndarray) -> Iterator[tuple]:
    """Seat the repeated pairs of a cell and send the new sums of tables to the cells of their words."""
    for _, (before, after, count, ends) in held.each("seats"):
        tables, total = held.joined("tables", np.int64, np.int64)
        room, sent, above = held.joined("served", np.int64, np.int64, np.int64)
        random = np.random.default_rng([sweep, held.cell, 0])
        tables = seat(count, tables, room[before], hall.chance(sent, above)[after], discount, ways, random).astype(np.int64)
        yield "tables", held.cell, 0, [tables, total + tables if sweep >= BURN_IN else total]
        yield from _slices("sums", held.cell, ends, *(np.bincount(x, tables, len(room)).astype(np.int64) for x in (before, after)))


def _serve(held: Held, hall: Hall | None, sweep: int, ways: np.ndarray | None) -> Iterator[tuple]:
    """Add up the tables that a cell's words have and were sent, seat them in the parent and answer the pairs' cells.

    ``hall`` is the parent before this step; without one, every word opens with one table.
    """
    once, = (a for _, a in held.each("once"))
    room, sent = (x.copy() for x in once)
    routes = {source: at for source, (at,) in held.each("repeated_at")}
    for source, sums in held.each("sums"):
        room[routes[source]] += sums[0]
        sent[routes[source]] += sums[1]
    if hall is None:
        above, rooms, chances = np.ones(len(sent), np.int64), np.zeros(len(sent), np.int64), np.zeros(len(sent))
    else:
        above, rooms, chances = _summed(held, hall, sweep - 1)
        even = np.full(len(sent), 1 / (hall.types + 1))
        above = seat(sent, above, np.full(len(sent), hall.tables), even, hall.discount, ways, np.random.default_rng([sweep, held.cell, 1])).astype(np.int64)
    yield "state", held.cell, 0, [room, sent, above, rooms, chances]
    yield "hall", held.cell, 0, [np.array([sent.sum(), above.sum(), (sent == 1).sum(), (sent == 2).sum()])]
    for source, at in routes.items():
        yield "served", source, held.cell, [room[at], sent[at], above[at]]


def _summed(held: Held, hall: Hall, sweep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables in the parent, and the sums over the samples of rooms and chances up to and with ``sweep``."""
    room, sent, above, rooms, chances = held.joined("state", np.int64, np.int64, np.int64, np.int64, np.float64)
    return (above, rooms + room, chances + hall.chance(sent, above)) if sweep >= BURN_IN else (above, rooms, chances)


def _average(held: Held, hall: Hall) -> Iterator[tuple]:
    """The averages of a cell's words, for itself and for the cells of all pairs."""
    _, rooms, chances = _summed(held, hall, SWEEPS - 1)
    room, chance = rooms / (SWEEPS - BURN_IN), chances / (SWEEPS - BURN_IN)
    for _, (words, count) in held.each("names"):
        yield "model", held.cell, 0, [words, count, room, chance]
    for kind in ("repeated", "single"):
        for source, (at,) in held.each(f"{kind}_at"):
            yield f"{kind}_model", source, held.cell, [room[at].astype(np.float32), chance[at].astype(np.float32)]


def _pairs(held: Held) -> tuple[np.ndarray, ...]:
    """All pairs of a cell: places of both words, counts, average tables, and the words by place."""
    words, before, after = held.joined("pairs", np.int64, np.int32, np.int32)
    count, tables = np.ones((2, len(before)))
    for _, seats in held.each("seats"):
        count[:len(seats[2])] = seats[2]
    for _, (_, total) in held.each("tables"):
        tables[:len(total)] = total / (SWEEPS - BURN_IN)
    return before, after, count, tables, words


def seating(training: DataFrame, counts: DataFrame, known: Vocabulary) -> tuple[DataFrame, float, int]:
    """Sample the seating of all texts of ``training``: blocks of the averaged model, the discount and the number of cells."""
    spark = training.sparkSession
    cells = CELLS + known.tokens // CELL_TOKENS
    most = KNOWN // cells
    run = fresh_run_dir(spark, "seating")

    def stored(blocks: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(CLEANUP)
        spark.conf.set(CLEANUP, "true")
        try:
            blocks.write.partitionBy("kind").parquet(f"{run}/{name}")
        finally:
            spark.conf.set(CLEANUP, before)
        return spark.read.schema(BLOCK).parquet(f"{run}/{name}").select("kind", "cell", "source", "arrays")

    def of(blocks: DataFrame, *kinds: str) -> DataFrame:
        return blocks.filter(F.col("kind").isin(*kinds))

    def total(blocks: DataFrame, kind: str, size: int) -> list[int]:
        return sum((unpacked(r["arrays"][0]) for r in of(blocks, kind).collect()), np.zeros(size, np.int64)).tolist()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches:
            words, count = known.code(table.column("word").to_numpy().view(np.uint64)), table.column("count").to_numpy()
            order, ends = _by_cell(_home(words, cells), cells)
            yield _blocks(_slices("words", 0, ends, words[order], count[order]))

    pairs = stored(_in_cells(pair_counts(training, known, cells), lambda held: _add_pairs(held, cells, most)), "pairs")
    words = stored(_in_cells(of(pairs, "repeated", "single").union(counts.select("word", "count").mapInArrow(dealt, BLOCK)), _open_words), "words")
    discount = _discount(*total(pairs, "sizes", 2))
    ways = _ways(discount)
    fixed, seated = of(words, "once", "repeated_at"), pairs
    served = stored(_in_cells(fixed.union(of(pairs, "sums")), lambda held: _serve(held, None, -1, None)), "served")
    customers, tables, *few = total(served, "hall", 4)
    hall = Hall(customers, tables, _discount(*few), known.types)
    ways_above = _ways(hall.discount)
    for sweep in range(SWEEPS):
        def sit(held: Held, hall=hall, sweep=sweep) -> Iterator[tuple]:
            return _sit(held, hall, sweep, discount, ways)

        def serve(held: Held, hall=hall, sweep=sweep) -> Iterator[tuple]:
            return _serve(held, hall, sweep, ways_above)

        seated = stored(_in_cells(of(pairs, "seats").union(of(seated, "tables")).union(of(served, "served")), sit), f"seated-{sweep}")
        served = stored(_in_cells(fixed.union(of(served, "state")).union(of(seated, "sums")), serve), f"served-{sweep}")
        customers, tables, *_ = total(served, "hall", 4)
        hall = Hall(customers, tables, hall.discount, known.types)
        if sweep:
            for name in ("seated", "served"):
                drop_own_table(spark, f"{run}/{name}-{sweep - 1}")
    model = stored(_in_cells(of(words, "names", "repeated_at", "single_at").union(of(served, "state")), lambda held: _average(held, hall)), "model")
    return of(pairs, "pairs", "seats", "frequent").union(of(seated, "tables")).union(model), discount, cells


def _word_rows(model: DataFrame) -> DataFrame:
    """The words of a model as plain rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in batch.column("arrays").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(unpacked(a)) for a in arrays], ["word", "count", "room", "chance"])

    return model.filter("kind = 'model'").mapInArrow(rows, "word bigint, count bigint, room double, chance double")


def fit(training: DataFrame, counts: DataFrame, known: Vocabulary) -> tuple[DataFrame, DataFrame, float]:
    """Sample the seating of all texts of ``training`` and return the model as plain tables.

    These are the words (``word`` as code, ``count``, ``room``: tables in its restaurant, ``chance``:
    the parent's), the pairs (``previous``, ``word``, ``count``, ``tables``) and the discount, all
    averaged over the samples.
    """
    model, discount, _ = seating(training, counts, known)

    def rows(table: pa.Table) -> pa.Table:
        before, after, count, tables, words = _pairs(Held(table))
        return pa.table({"previous": words[before], "word": words[after], "count": count.astype(np.int64), "tables": tables})

    pairs = model.filter("kind in ('pairs', 'seats', 'tables')").groupBy("cell").applyInArrow(rows, PAIRS)
    return _word_rows(model), pairs, discount


def _look_up(held: Held, discount: float, unseen: float) -> Iterator[tuple]:
    """Answer what parts of the texts ask of a cell, added up by text."""
    before, after, count, tables, words = _pairs(held)
    room, chance = (np.concatenate(x) for x in zip(*(held.joined(f"{k}_model", np.float32, np.float32) for k in ("repeated", "single")), strict=True))
    key = mix(_key(words[before], words[after]))  # the first bits of all hashes in a cell are alike
    order = np.argsort(key)
    gain = np.append(_gain(count, tables, room[before], chance[after], discount)[order], 0)
    pairs = Hashes(key[order])
    for part, (previous, word, text) in held.each("asked_pairs"):
        sums = np.bincount(text, gain[pairs.find(mix(_key(previous, word)))])
        some = np.flatnonzero(sums)
        yield "gains", part, held.cell, [some.astype(np.int32), sums[some].astype(np.float32)]
    names, count, room, chance = held.joined("model", np.int64, np.int64, np.float64, np.float64)
    order = np.argsort(names.view(np.uint64))
    names, count, room, chance = (x[order] for x in (names, count, room, chance))
    known = Hashes(names.view(np.uint64))
    seen, base = np.append(np.ones(len(names)), 0), np.append(np.log10(count + 1.0), 0)
    log = np.append(_backed(count, room, chance, discount), unseen)
    for part, (word, text) in held.each("asked_words"):
        at = known.find(word.view(np.uint64))
        some, text = np.unique(text, return_inverse=True)
        yield "words", part, held.cell, [some, *(np.bincount(text, x[at]) for x in (seen, base, log))]
    for part, arrays in held.each("texts"):
        yield "texts", part, 0, arrays


def _gain(count: np.ndarray, tables: np.ndarray, room: np.ndarray, chance: np.ndarray, discount: float) -> np.ndarray:
    """Log of what a pair adds to the chance of backing off from its first word times the parent's of the second."""
    return np.log10(1 + (count - discount * tables) / ((STRENGTH + discount * room) * chance))


def _backed(count: np.ndarray, room: np.ndarray, chance: np.ndarray, discount: float) -> np.ndarray:
    """Log of a word's chance of backing off times the parent's chance of it.

    Both words of a pair run through all tokens of a text, so each token counts once for each.
    """
    return np.log10((STRENGTH + discount * room) / (STRENGTH + count) * chance)


def _frequent_pairs(model: DataFrame, known: Vocabulary, room: np.ndarray, chance: np.ndarray, discount: float) -> tuple[Hashes, np.ndarray]:
    """The gains of the most frequent pairs of frequent words, at most ``KNOWN``, which every task holds."""
    def rows(table: pa.Table) -> pa.Table:
        held = Held(table)
        previous, word, count, at = held.joined("frequent", np.int64, np.int64, np.int64, np.int64)
        _, total = held.joined("tables", np.int64, np.int64)
        return pa.table({"previous": previous, "word": word, "count": count, "tables": total[at] / (SWEEPS - BURN_IN)})

    frequent = model.filter("kind in ('frequent', 'tables')").groupBy("cell").applyInArrow(rows, PAIRS)
    table = frequent.filter(known.has(F.col("previous")) & known.has(F.col("word"))).toArrow()
    previous, word, count, tables = (table[c].to_numpy() for c in ("previous", "word", "count", "tables"))
    key = _key(previous, word)
    order = np.argsort(key)
    return Hashes(key[order]), np.append(_gain(count, tables, room[previous], chance[word], discount)[order], 0)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training`` (both: ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under word
    counts with one added) and ``score`` (the same under the model).  Null and empty texts are an
    end alone.  Words never seen in training share one place in the vocabulary.  Repeated rows are
    scored one by one; other columns are ignored.
    """
    counts = written(word_counts(training), "word-counts")
    known = vocabulary(counts)
    model, discount, cells = seating(training, counts, known)
    words = _word_rows(model)
    unseen = float(np.log10(max(1e-300, 1 - (words.agg(F.sum("chance")).first()[0] or 0.0))))
    top = words.filter(known.has(F.col("word"))).toArrow()
    count, room, chance, logs = np.zeros((4, len(known.words) + 1))
    for values, name in ((count, "count"), (room, "room"), (chance, "chance")):
        values[top["word"].to_numpy()] = top[name].to_numpy()
    logs[:-1] = _backed(count[:-1], room[:-1], chance[:-1], discount)
    pairs, gain = _frequent_pairs(model, known, room, chance, discount)
    base = np.append(np.log10(known.counts + 1.0), 0)
    every = float(np.log10(known.tokens + known.types + 1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def asked() -> Iterator[tuple]:
            ids, missing, lengths, previous, word = (np.concatenate(x) for x in zip(*held, strict=True))
            text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            found, key = (word >= 0) & (word < len(known.words)), _key(previous, word)
            place = pairs.find(key)
            index, begin = np.where(found, word, -1), np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(x, begin) for x in (found.astype(np.int64), base[index], logs[index] + gain[place])]
            yield "texts", part % cells, part, [ids, missing, lengths, *sums]
            rare, other = np.flatnonzero(~found), np.flatnonzero(place < 0)
            order, ends = _by_cell(_cell(key[other], cells), cells)
            yield from _slices("asked_pairs", part, ends, *(x[other[order]] for x in (previous, word, text)))
            order, ends = _by_cell(_home(word[rare], cells), cells)
            yield from _slices("asked_words", part, ends, *(x[rare[order]] for x in (word, text)))

        for batch in batches:
            for at, _, first, previous, word in known.pairs(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(first) - 1)
                held.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), np.diff(first), previous, word))
                size += len(word)
                if size > GATHERED:
                    yield _blocks(asked())
                    held, size, part = [], 0, part + 1
        if held:
            yield _blocks(asked())

    def add_up(table: pa.Table) -> pa.Table:
        held = Held(table)
        (_, (ids, missing, lengths, found, base, logs)), = held.each("texts")
        for _, (text, gain) in held.each("gains"):
            logs[text] += gain
        for _, (text, *more) in held.each("words"):
            for sums, x in zip((found, base, logs), more, strict=True):
                sums[text] += x.astype(sums.dtype)
        return pa.table({"doc_id": pa.array(ids, mask=missing), "n_tokens": lengths, "n_known": found,
                         "train_tokens": np.full(len(ids), known.tokens), "base_score": base - lengths * every, "score": logs})

    asked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(ask, BLOCK)
    answers = _in_cells(model.filter("kind <> 'frequent'").union(asked), lambda held: _look_up(held, discount, unseen))
    return answers.groupBy("cell").applyInArrow(
        add_up, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of a data folder under a model that has not seen one in seven of them."""
    docs = documents(spark, data_dir)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    scores = score_texts(docs, docs.filter(~held))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
