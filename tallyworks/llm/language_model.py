"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant, and all of them share the
unigram restaurant as their parent. Its base distribution is uniform over the vocabulary plus one
unknown word. Nothing is pruned, and no task holds more than one grid cell of the model (see
:mod:`tallyworks.llm.bigram_grid`).

The Gibbs sampler alternates two steps. Each cell resamples its seating with the table counts of
other cells held fixed. Table counts are then aggregated per token, which also resamples the parent.
Each iteration after burn-in is a sample, and a token's probability is the mean over the samples.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays, bigram_scoring, bigram_training
from tallyworks.llm.bigram_grid import ARRAYS_SCHEMA, Batches
from tallyworks.llm.bigram_scoring import SUM_COLUMNS
from tallyworks.llm.bigram_training import GlobalCounts, SamplerConfig
from tallyworks.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    text_or_empty,
)
from tallyworks.llm.steps import Scratch, store
from tallyworks.operators.projection import ensure_parallelism
from tallyworks.sources.tables import inline_table


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    cell_bytes: int = 2**24,
    passes: int = 2,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, and the log10
    probability of the text under an add-one unigram model (``base_score``) and under this model
    (``score``), with its ``perplexity``. The model has one cell per ``cell_bytes`` of text. Scoring
    splits the cells over ``passes`` passes, trading extra corpus scans for less scratch disk.
    Words are identified by a 64-bit hash. The result does not depend on the partitioning.

    Null or empty text is a single end token. A null ``held_out`` is treated as true. Duplicate
    rows are each counted and scored. With no training rows, every token is the unknown word
    and scores 0. Other columns are ignored, and empty input returns an empty result.
    """
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = ensure_parallelism(
        docs.select("doc_id", *doc_key_columns(), is_held_out, text_or_empty()), "doc"
    )
    doc_sizes = store(
        texts.withColumn("bytes", F.octet_length("text") + 1).drop("text"), "text-sizes"
    )
    total_bytes = doc_sizes.agg(F.sum("bytes")).first()[0] or 1

    with Scratch(docs.sparkSession, "language-model") as scratch:
        model = _BigramModel(
            scratch, texts, math.ceil(math.sqrt(total_bytes / cell_bytes)), sampler
        )
        pass_indices = range(min(passes, model.cells))
        sums = _union_all(
            scratch.store(model.score(texts, pass_idx, passes))
            for pass_idx in pass_indices
        )
        sums = store(
            sums.groupBy(*DOC_KEY).sum(*SUM_COLUMNS).toDF(*DOC_KEY, *SUM_COLUMNS),
            "log-probabilities",
        )

    # Duplicate rows were summed under one key, so divide by their count.
    per_row_sums = {name: F.expr(f"{name} div count") for name in SUM_COLUMNS}
    sums = sums.join(doc_sizes.groupBy(*DOC_KEY).count(), DOC_KEY).withColumns(
        per_row_sums
    )
    score = F.col("score") * bigram_scoring.FIXED_POINT_UNIT
    return doc_sizes.join(sums, DOC_KEY).select(
        "doc_id",
        "held_out",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.census[0].tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") * bigram_scoring.FIXED_POINT_UNIT).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("tokens")).alias("perplexity"),
    )


class _BigramModel:
    """Stored arrays for all cells and iterations. ``census`` holds global counts per iteration."""

    def __init__(
        self, scratch: Scratch, texts: DataFrame, side: int, sampler: SamplerConfig
    ) -> None:
        self._scratch = scratch
        self._side = side
        self._sampler = sampler
        self.cells = side**2
        partial_counts = texts.mapInArrow(
            partial(bigram_training.count, side),
            "cell bigint, load bigint, context binary, word binary, customers binary",
        )
        bigrams = seating = self._in_cells(
            partial(bigram_training.gather, side), partial_counts
        )
        self._loads = _collect_array(bigrams, "load")
        self._stored = [bigrams]
        self.census = {}
        state = []

        for iteration in range(sampler.burn_in + sampler.samples + 1):
            prev_counts = self.census.get(iteration - 1)
            if prev_counts:
                inputs = _select_arrays(
                    [bigrams, *state], bigram_training.resampling_inputs(iteration)
                )
                resample = partial(
                    bigram_training.reseat, sampler, iteration, prev_counts
                )
                seating = self._in_cells(resample, inputs)
            partial_sums = _select_arrays(
                [bigrams, seating] if iteration else [bigrams],
                bigram_training.aggregation_inputs(iteration),
            )
            totals = self._in_cells(
                partial(bigram_training.total, sampler, iteration, prev_counts),
                partial_sums,
            )
            self.census[iteration] = GlobalCounts(
                *map(sum, zip(*_collect_array(totals, "census").values()))
            )
            state = [seating, totals] if iteration else [totals]
            if iteration == 0 or iteration > sampler.burn_in:
                self._stored += state

    def score(self, texts: DataFrame, pass_idx: int, passes: int) -> DataFrame:
        """Sum the token scores per document for the cells in one pass.

        To mitigate skew, hot cells are replicated and their requests are spread over the replicas.
        """
        loads = np.array([self._loads.get(cell, [0])[0] for cell in range(self.cells)])
        replicas = np.ceil(loads / max(1.5 * loads.mean(), 1)).astype(np.int64)
        replicas[np.arange(self.cells) % passes != pass_idx] = 0
        task_cells = arrays.group_indices(replicas).tolist()
        tasks = inline_table(
            texts.sparkSession, enumerate(task_cells), "task int, cell bigint"
        )

        samples = {i: self.census[i] for i in self.census if i > self._sampler.burn_in}
        model = _select_arrays(self._stored, bigram_scoring.scoring_inputs(samples))
        requests = texts.mapInArrow(
            partial(bigram_scoring.request, self._side, replicas),
            "task int, block bigint, pairs binary, runs binary",
        )
        # The broadcast table has only one row per task of the next stage.
        responses = (
            model.join(F.broadcast(tasks), "cell")
            .unionByName(requests, allowMissingColumns=True)
            .repartitionById(max(len(task_cells), 1), "task")
            .sortWithinPartitions(F.isnull("cell"))
            .mapInArrow(
                partial(bigram_scoring.answer, self._sampler, samples),
                "block bigint, sums binary",
            )
        )
        schema = ", ".join(
            [DOC_KEY_SCHEMA, *[f"{name} bigint" for name in SUM_COLUMNS]]
        )
        return responses.repartition("block").mapInArrow(bigram_scoring.add_up, schema)

    def _in_cells(self, func: Callable[[Batches], Batches], df: DataFrame) -> DataFrame:
        by_cell = df.repartitionById(self.cells, F.col("cell").cast("int"))
        return self._scratch.store(by_cell.mapInArrow(func, ARRAYS_SCHEMA))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _select_arrays(dfs: Iterable[DataFrame], names: Sequence[str]) -> DataFrame:
    return _union_all(dfs).filter(F.col("name").isin(*names))


def _collect_array(df: DataFrame, name: str) -> dict[int, list[int]]:
    """Collect a small named array from every cell to the driver, keyed by cell."""
    rows = _select_arrays([df], [name]).collect()
    return {row.cell: np.frombuffer(row.data, row.dtype).tolist() for row in rows}
