"""Population scoring and the evolutionary linear-model search.

Scoring a population of linear models is the hot loop of the genetic search:
every generation needs the mean absolute error of every candidate over all
training rows. One Spark job does it: ``mapInArrow`` multiplies blocks of
rows by the candidate matrix (NumPy inside the task) and emits one partial
sum per candidate and partition; a ``groupBy`` adds the partials. The rows
never leave their partition, and the candidate matrix travels with the task:
the population of a search, or one block of a table of candidates.

A search scans the same rows hundreds of times, so it first packs rows with
similar values into blocks. Where a candidate's predictions are all too high
or all too low within a block, the block's summed columns give its exact error
at once; only the other blocks are worked out row by row. The share of those
falls as the rows grow denser. The blocks are cached as the arrays that a scan
needs, so a generation reads them in small pieces and prepares nothing again.

The search itself keeps the population on the driver: it is model
parameters (population x 6 numbers), never data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast import FEATURES, runtime
from starcast.operators import batch_scoring
from starcast.operators.linear import LinearModel

MAE_FLOOR = 1e-12
BLOCK_ROWS = 1024
NEAR_ROWS = 128
"""Similar rows in a block of a search."""
SORTED_ROWS = 1 << 19
"""Rows of a task that are sorted into blocks together."""
RANGES_PER_PARTITION = 4
"""Value ranges that are packed apart from each other, for each partition of a search."""
BLOCKS_AT_ONCE = 16
"""Blocks that are scored together; their errors by 1000 candidates should fit a core's cache."""
BLOCK_MODELS = 4096
"""Candidates of a table that one scan scores."""
Candidate = tuple[int, Sequence[float], float]
"""Model id, weights and bias."""

PARTIAL_SCHEMA = "model_id bigint, abs_err_sum double, n bigint"


def _population_arrays(models: Sequence[tuple[int, Sequence[float], float]]):
    ids = np.array([m[0] for m in models], dtype=np.int64)
    w = np.array([list(m[1]) for m in models], dtype=np.float64).reshape(len(ids), -1 if len(ids) else len(FEATURES))
    b = np.array([m[2] for m in models], dtype=np.float64)
    return ids, w, b


def _abs_error_partials(ids: np.ndarray, w: np.ndarray, b: np.ndarray, names: Sequence[str], label: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.float64)
        n = 0
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names]).astype(np.float64)
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
            for lo in range(0, len(y), BLOCK_ROWS):
                xb, yb = x[lo:lo + BLOCK_ROWS], y[lo:lo + BLOCK_ROWS]
                p = xb @ w.T
                p += b
                p -= yb[:, None]
                np.abs(p, out=p)
                total += p.sum(axis=0)
            n += len(y)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(total), pa.array(np.full(len(ids), n, dtype=np.int64))],
                names=["model_id", "abs_err_sum", "n"],
            )
    return run


def fitness_of_population(rows: DataFrame, models: Sequence[tuple[int, Sequence[float], float]],
                          names: Sequence[str] = FEATURES, label: str = "rating") -> DataFrame:
    """(model_id, mae, fitness) for every model of the population, one scan of ``rows``.

    mae is the mean of |w . x + bias - rating| on unclamped, unrounded
    predictions; fitness = 1 / max(mae, 1e-12)^3. Models with no rows to
    score get NULL mae and fitness.
    """
    spark = rows.sparkSession
    ids, w, b = _population_arrays(models)
    partials = rows.select(*names, label).mapInArrow(_abs_error_partials(ids, w, b, names, label), PARTIAL_SCHEMA)
    sums = partials.groupBy("model_id").agg(F.sum("abs_err_sum").alias("s"), F.sum("n").alias("n"))
    population = spark.createDataFrame([(int(i),) for i in ids], "model_id bigint")
    mae = F.try_divide(F.col("s"), F.col("n"))
    return population.join(sums, "model_id", "left").select(
        "model_id",
        mae.alias("mae"),
        F.when(mae.isNotNull(), F.lit(1.0) / F.pow(F.greatest(mae, F.lit(MAE_FLOOR)), F.lit(3.0))).alias("fitness"),
    )


def score_in_blocks(models: DataFrame, score: Callable[[list[Candidate]], DataFrame], name: str,
                    block_models: int = BLOCK_MODELS) -> DataFrame:
    """What ``score`` returns for each block of a candidate table (model_id, weights, bias), as one written table.

    Only one block at a time is on the driver and in the tasks, however many candidates there are.
    """
    path = runtime.new_table_path(models.sparkSession, name)
    rows = models.select("model_id", "weights", "bias").orderBy("model_id").toLocalIterator()
    candidates = ((int(r["model_id"]), [float(v) for v in r["weights"]], float(r["bias"])) for r in rows)
    block = list(islice(candidates, block_models))
    while True:  # an empty table still gives an empty result
        score(block).write.mode("append").parquet(path)
        block = list(islice(candidates, block_models))
        if not block:
            return models.sparkSession.read.parquet(path)


def population_fitness(train_rows: DataFrame, models: DataFrame, block_models: int = BLOCK_MODELS) -> DataFrame:
    return score_in_blocks(models, lambda block: fitness_of_population(train_rows, block), "fitness", block_models)


def best_candidate(fitness: DataFrame, models: DataFrame) -> DataFrame:
    """The candidate with the smallest mae; the smallest model_id wins a tie."""
    best = fitness.where(F.col("mae").isNotNull()).orderBy("mae", "model_id").limit(1)
    return best.join(models.select("model_id", "weights", "bias"), "model_id").select(
        "model_id", "weights", "bias", "mae", "fitness"
    )


def candidate_ranking(fitness: DataFrame, k: int = 10) -> DataFrame:
    """The k fittest candidates with rank 1..k (top-k first, then a window over k rows)."""
    top = fitness.orderBy(F.col("mae").asc_nulls_last(), "model_id").limit(k)
    order = Window.orderBy(F.col("mae").asc_nulls_last(), "model_id")
    return top.select(F.row_number().over(order).alias("rank"), "model_id", "mae", "fitness")


def candidate_star_metrics(rows_with_split: DataFrame, models: Sequence[tuple[int, Sequence[float], float]],
                           names: Sequence[str] = FEATURES, label: str = "rating") -> DataFrame:
    """Star metrics of every candidate on each split, one scan: (model_id, split, n, mad, rmse, accuracy_pct)."""
    sums = batch_scoring.star_metric_sums(rows_with_split, names, models, label)
    return batch_scoring.finish(sums, ["model_id", "split"], ["n", "mad", "rmse", "accuracy_pct"])


@dataclass
class GeneticSettings:
    """Search constants; the defaults are the original run's."""

    population: int = 1000
    generations: int = 300
    crossover_rate: float = 0.7
    mutation_rate: float = 0.1
    gene_range: float = 1.0
    seed: int = 42
    genes: int = len(FEATURES) + 1
    partitions: int | None = None
    """Partitions of the cached training rows; the cluster's default parallelism unless given."""


@dataclass
class GeneticResult:
    model: LinearModel
    mae: float
    fitness: float
    generations: int
    scans: int
    history: list[float] = field(default_factory=list)


def _near_rows_first(values: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``NEAR_ROWS`` consecutive ones have similar values: halved again and again where they vary most."""
    with np.errstate(invalid="ignore"):
        spread = values.std(axis=0)
        values = values / np.where(spread > 0, spread, 1.0)
        parts, found = [np.arange(len(values))], []
        while parts:
            part = parts.pop()
            if len(part) <= NEAR_ROWS:
                found.append(part)
                continue
            column = values[part, values[part].std(axis=0).argmax()]
            middle = -(-len(part) // NEAR_ROWS) // 2 * NEAR_ROWS
            part = part[np.argpartition(column, middle)]
            parts += [part[middle:], part[:middle]]
    return np.concatenate(found)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``NEAR_ROWS`` rows (features, label, count) as packed doubles: features, 1, minus the label, count."""
    def pack(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[_near_rows_first(rows[:, :-1])]
        short = np.repeat(rows[-1:], -len(rows) % NEAR_ROWS, axis=0)
        short[:, -1] = 0  # rows that only fill the last block count nothing
        rows = np.concatenate([rows, short])
        rows = np.column_stack([rows[:, :-2], np.ones(len(rows)), -rows[:, -2], rows[:, -1]])
        return pa.RecordBatch.from_arrays([pa.array([block.tobytes() for block in rows.reshape(-1, NEAR_ROWS, rows.shape[1])], pa.binary())], ["block"])

    waiting, n = [], 0
    for batch in batches:
        waiting.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]))
        n += batch.num_rows
        if n >= SORTED_ROWS:
            yield pack(np.concatenate(waiting))
            waiting, n = [], 0
    if n:
        yield pack(np.concatenate(waiting))


def near_blocks(rows: DataFrame, partitions: int, names: Sequence[str] = FEATURES, label: str = "rating") -> DataFrame:
    """Counted rows in packed blocks of similar ones, dealt evenly over ``partitions``.

    Each task packs one range of labels and last features, so the more rows there are, the closer are those of a block.
    """
    ranges = rows.select(*names, label, WEIGHT).repartitionByRange(RANGES_PER_PARTITION * partitions, label, *reversed(names))
    return ranges.mapInArrow(_pack_blocks, "block binary").repartition(partitions)


@dataclass
class _Blocks:
    """Some blocks of similar rows: what tells errors in a whole block, and the rows for where that isn't enough."""

    rows: np.ndarray
    """By block, column and row: features, 1 and minus the label, each times the row's count."""
    middle: np.ndarray
    reach: np.ndarray
    """Half the extent of a block in each column."""
    total: np.ndarray
    n: int

    @classmethod
    def unpack(cls, blocks: Sequence[bytes]) -> _Blocks:
        packed = np.frombuffer(b"".join(blocks)).reshape(len(blocks), NEAR_ROWS, -1)
        rows, counts = packed[:, :, :-1], packed[:, :, -1:]
        low, high = rows.min(axis=1), rows.max(axis=1)
        weighted = np.ascontiguousarray((rows * counts).transpose(0, 2, 1))
        return cls(weighted, (low + high) / 2, (high - low) / 2, weighted.sum(axis=2), int(counts.sum()))

    def error_sums(self, models: np.ndarray) -> np.ndarray:
        """The sum of absolute errors of each model (weights, bias, 1)."""
        # No error in a block is further than its reach from the one in its middle. NaN compares as mixed.
        mixed = ~(np.abs(self.middle @ models.T) > self.reach @ np.abs(models.T))
        sums = np.where(mixed, 0.0, np.abs(self.total @ models.T)).sum(axis=0)
        space, each = np.empty((len(models), NEAR_ROWS)), np.ones(NEAR_ROWS)
        for block in np.flatnonzero(mixed.any(axis=1)):
            some = np.flatnonzero(mixed[block])
            errors = np.matmul(models.take(some, axis=0), self.rows[block], out=space[:len(some)])
            sums[some] += np.abs(errors, out=errors) @ each
        return sums


def _unpacked(blocks: DataFrame) -> RDD:
    """Packed blocks as :class:`_Blocks` of ``BLOCKS_AT_ONCE`` each."""
    def run(rows: Iterator) -> Iterator[_Blocks]:
        while some := [row.block for row in islice(rows, BLOCKS_AT_ONCE)]:
            yield _Blocks.unpack(some)
    return blocks.rdd.mapPartitions(run)


def _mean_errors(blocks: RDD | DataFrame, population: np.ndarray) -> np.ndarray:
    """MAE of every row of ``population`` (genes: the weights, then the bias), one scan of packed or unpacked blocks."""
    models = np.column_stack([population, np.ones(len(population))])

    def run(parts: Iterator[_Blocks]) -> Iterator[np.ndarray]:
        sums = np.zeros(len(models) + 1)
        for part in parts:
            sums += np.append(part.error_sums(models), part.n)
        yield sums

    unpacked = _unpacked(blocks) if isinstance(blocks, DataFrame) else blocks
    *sums, n = sum(unpacked.mapPartitions(run).collect(), np.zeros(len(models) + 1))
    if n == 0:
        raise ValueError("genetic search needs at least one training row")
    # Round to 12 significant digits so partition-dependent summation order cannot redirect the draws.
    return np.array([float(f"{s / n:.12g}") for s in sums])


def _fitness(mae: np.ndarray) -> np.ndarray:
    return 1.0 / np.power(np.maximum(mae, MAE_FLOOR), 3)


def _next_generation(pop: np.ndarray, fit: np.ndarray, cfg: GeneticSettings, rng: np.random.Generator) -> np.ndarray:
    """Roulette selection with replacement, one-cut crossover and per-gene mutation, vectorized."""
    size, genes = pop.shape
    pairs = (size + 1) // 2
    cum = np.cumsum(fit)
    # A parent is the first candidate whose cumulative fitness reaches the drawn slice.
    picks = np.minimum(np.searchsorted(cum, rng.random((pairs, 2)) * cum[-1], side="left"), size - 1)
    first, second = pop[picks[:, 0]], pop[picks[:, 1]]
    cross = rng.random(pairs) < cfg.crossover_rate
    cuts = rng.integers(0, genes + 1, pairs)
    tail = cross[:, None] & (np.arange(genes)[None, :] >= cuts[:, None])
    children = np.empty((2 * pairs, genes))
    children[0::2] = np.where(tail, second, first)
    children[1::2] = np.where(tail, first, second)
    mutate = rng.random(children.shape) < cfg.mutation_rate
    children = np.where(mutate, rng.random(children.shape) * cfg.gene_range, children)
    return children[:size]


WEIGHT = "_rows"


def collapse_repeats(rows: DataFrame, names: Sequence[str] = FEATURES, label: str = "rating") -> DataFrame:
    """Identical (features, label) rows as one row with their count in ``_rows``.

    The mean absolute error of any model is the count-weighted mean over
    these rows, exactly; the search scans this table once per generation, so
    every repeat removed here is removed from every scan. The aggregate is
    partial before its shuffle, so a row repeated very often costs one row
    per task.
    """
    return rows.groupBy(*names, label).agg(F.count(F.lit(1)).alias(WEIGHT))


def _errors_by_genes(blocks: RDD | DataFrame, population: np.ndarray, known: dict[bytes, float]) -> dict[bytes, float]:
    """The MAE of each candidate by its genes; one scan scores those that are not ``known`` yet, each once."""
    by_genes = {genes.tobytes(): genes for genes in population}
    new = [key for key in by_genes if key not in known]
    found = dict(zip(new, _mean_errors(blocks, np.array([by_genes[key] for key in new])).tolist())) if new else {}
    return {key: found[key] if key in found else known[key] for key in by_genes}


def _evolve(train_rows: DataFrame, pop: np.ndarray, breed: Callable[[int, np.ndarray, np.ndarray], np.ndarray], generations: int,
            partitions: int | None, names: Sequence[str], label: str) -> GeneticResult:
    """Replace ``pop`` ``generations`` times by ``breed(generation, population, fitness)``; the last generation's fittest wins.

    ``train_rows`` is collapsed to distinct rows with counts, packed into blocks and cached for the generations' scans.
    """
    partitions = partitions or train_rows.sparkSession.sparkContext.defaultParallelism
    blocks = _unpacked(near_blocks(collapse_repeats(train_rows, names, label), partitions, names, label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        history, known = [], {}
        for generation in range(generations + 1):
            known = _errors_by_genes(blocks, pop, known)  # children that equal a parent keep its error
            mae = np.array([known[genes.tobytes()] for genes in pop])
            if generation < generations:
                history.append(float(np.nanmin(mae)))
                pop = breed(generation, pop, np.nan_to_num(_fitness(mae), nan=0.0))
    finally:
        blocks.unpersist()
    best = int(np.nanargmin(mae))
    model = LinearModel.of(pop[best, :-1], pop[best, -1])
    return GeneticResult(model, float(mae[best]), float(_fitness(mae)[best]), generations, generations + 1, history)


def genetic_fit(train_rows: DataFrame, settings: GeneticSettings | None = None,
                names: Sequence[str] = FEATURES, label: str = "rating") -> GeneticResult:
    """Fit a least-absolute-error linear model by evolutionary search.

    Genes start uniform in [0, gene_range) (1 for raw features, 10 for scaled
    ones in the original runs) and mutation redraws from that range, so no
    weight is negative. Parents are drawn with replacement in proportion to
    fitness 1 / MAE^3; a pair swaps tails at a cut in 0..6 with probability
    ``crossover_rate``; each gene then mutates with ``mutation_rate``.
    Children replace the whole population; the winner is the fittest model of
    the last generation (generations + 1 scans in all).
    """
    cfg = settings or GeneticSettings()
    rng = np.random.default_rng(cfg.seed)
    start = rng.random((cfg.population, cfg.genes)) * cfg.gene_range
    return _evolve(train_rows, start, lambda _, pop, fit: _next_generation(pop, fit, cfg, rng), cfg.generations,
                   cfg.partitions, names, label)


@dataclass(frozen=True)
class RecordedSearch:
    """The first population of a search and every random number that it draws, for a gene range of 1."""

    start: np.ndarray
    """Genes by candidate: five weights, then the bias."""
    parent_draw: np.ndarray
    """By generation and child: the share of the total fitness at which its parent stands."""
    swap_from: np.ndarray
    """By generation and child: the gene from which on it swaps with its neighbour; the number of genes swaps none."""
    new_genes: np.ndarray
    """By generation, child and gene: the value of a mutated gene, -1 where it stays."""

    def breed(self, generation: int, pop: np.ndarray, fit: np.ndarray, gene_range: float) -> np.ndarray:
        size, genes = pop.shape
        reached = np.cumsum(fit)
        picks = np.searchsorted(reached, self.parent_draw[generation] * reached[-1], side="left")
        children = pop[np.minimum(picks, size - 1)]
        neighbours = children[np.minimum(np.arange(size) ^ 1, size - 1)]
        children = np.where(np.arange(genes) >= self.swap_from[generation][:, None], neighbours, children)
        new = self.new_genes[generation]
        return np.where(new == -1, children, new * gene_range)


def recorded_search(candidates: DataFrame, draws: DataFrame) -> RecordedSearch:
    """Read a search from its candidates (model_id, weights, bias) and its draws, one row per generation and child.

    Both hold model parameters, as many as the search has candidates and generations, whatever the size of the data.
    """
    genes = candidates.orderBy("model_id").select(F.concat("weights", F.array("bias")).alias("genes")).toArrow()["genes"]
    start = np.array(genes.to_pylist(), dtype=np.float64)
    drawn = draws.orderBy("generation", "child").select("parent_draw", "swap_from", "new_genes").toArrow()
    by_child = (-1, len(start))
    new_genes = drawn["new_genes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return RecordedSearch(start, drawn["parent_draw"].to_numpy().reshape(by_child), drawn["swap_from"].to_numpy().reshape(by_child),
                          new_genes.reshape(*by_child, start.shape[1]))


def repeat_search(train_rows: DataFrame, search: RecordedSearch, gene_range: float = 1.0,
                  names: Sequence[str] = FEATURES, label: str = "rating") -> GeneticResult:
    """The search of :func:`genetic_fit` with recorded draws in place of random ones."""
    return _evolve(train_rows, search.start * gene_range, lambda g, pop, fit: search.breed(g, pop, fit, gene_range),
                   len(search.parent_draw), None, names, label)
