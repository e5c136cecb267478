"""Training rows packed into bounded blocks, and the sums over them from which models are fitted.

One pass over the blocks serves every fold of every dataset, so the number of jobs depends on the model alone.
Rows are dealt into blocks by hashed id. Each block is thus a uniform sample, whatever the cluster's size.
"""

import math
import pickle
import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from threading import RLock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import typed_literal
from tabwright.functions.vectors import to_matrix
from tabwright.models.folds import FOLD_COL, LABEL_COL
from tabwright.models.predictors import Predictor, from_records, to_records
from tabwright.operators.array_sums import sum_by_key
from tabwright.session import run_concurrently
from tabwright.sources.storage import materialize

BLOCK_ROWS = 2048
BLOCKS_PER_TASK = 128

# Blocks whose features take a byte each can be joined in runs of this many.
BLOCKS_PER_RUN = 32

_SOLUTION_SCHEMA = "number bigint, model binary, missed string"


class FitProblem(NamedTuple):
    """One model to fit: on a dataset without the fold ``fit``, from the features at the places in ``view``."""

    dataset: int
    fit: int
    view: tuple[int, ...]
    n_classes: int


class Part(NamedTuple):
    """What a problem may see of a block. ``draws`` are hashes of the row ids; ``carried`` is kept between passes."""

    features: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    is_first: bool
    carried: np.ndarray | None

    def of_rows(self, rows: np.ndarray) -> "Part":
        return Part(
            *(
                it.take(rows, axis=0) if isinstance(it, np.ndarray) else it
                for it in self
            )
        )


class NotConvergedWarning(RuntimeWarning):
    """A solver ran out of passes before it met its tolerance. The best model so far is used."""


class OnceCache:
    """Results that threads share, each computed by the first that asks."""

    def __init__(self):
        self._lock, self._results = RLock(), {}

    def get[Result](self, name: str, compute: Callable[[], Result]) -> Result:
        with self._lock:
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]


@dataclass(frozen=True)
class Blocks:
    """A checkpointed table with one row per block. ``counts`` and ``widths`` are each dataset's blocks and features.

    All blocks of a dataset in ``gathered`` lie in one task, and make one run.
    """

    table: DataFrame
    counts: Sequence[int]
    widths: Sequence[int]
    gathered: frozenset[int] = frozenset()
    derived: OnceCache = field(default_factory=OnceCache, init=False, compare=False)

    @classmethod
    def of(
        cls, rows: DataFrame, sizes: Sequence[int], widths: Sequence[int]
    ) -> "Blocks":
        """Pack rows with a ``dataset`` from 0, ``row_no``, ``FOLD``, ``LABEL`` and ``features``.

        Where there are enough datasets to keep all cores busy, those that fit into one run are not spread over tasks.
        """
        counts = [max(math.ceil(size / BLOCK_ROWS), 1) for size in sizes]
        n_blocks = sum(counts)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(min(n_blocks, n_cores), n_blocks // BLOCKS_PER_TASK)
        spans = [
            1 if len(counts) > n_cores and count <= BLOCKS_PER_RUN else count
            for count in counts
        ]
        firsts = [0, *np.cumsum(spans).tolist()]
        own_count, span, first = (
            typed_literal(it, "array<int>")[col("dataset")]
            for it in (counts, spans, firsts)
        )
        draw = xxhash64(ROW_NO, lit("block"))
        dealt = rows.withColumns(
            {"draw": draw, "block": pmod(draw, own_count).cast("int")}
        )
        dealt = dealt.withColumn(
            "task", (first + col("block") % span) % n_tasks
        ).repartitionById(n_tasks, "task")
        packed = dealt.groupBy("task", "dataset", "block").applyInArrow(
            _serialize_block, "dataset int, arrays binary"
        )
        return cls(
            materialize(packed),
            counts,
            widths,
            frozenset(np.flatnonzero(np.equal(spans, 1)).tolist()),
        )

    def total[State](
        self,
        states: Mapping[FitProblem, State],
        measure: Callable[[State, Part], np.ndarray],
        finish: Callable[[State, np.ndarray], np.ndarray] = lambda state, sums: sums,
        n_sums: int | None = None,
    ) -> dict[FitProblem, np.ndarray]:
        """``finish`` of the sum of ``measure`` over each problem's blocks. Both results come flattened.

        The sums stay on the executors, unless ``n_sums``, their number for all problems together, is small.
        """
        if not states:
            return {}
        problems = list(states)
        own_states = list(states.values())
        is_lone = [self.counts[problem.dataset] == 1 for problem in problems]

        def measured(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for number, part in iter_problem_parts(batch, problems):
                sums = measure(own_states[number], part).ravel()
                # The sums of a lone block are complete, and what is made of them is smaller to send.
                yield number, (
                    finish(own_states[number], sums) if is_lone[number] else sums
                )

        def finished(number: int, sums: np.ndarray) -> np.ndarray:
            return sums if is_lone[number] else finish(own_states[number], sums)

        results = sum_by_key(
            self.table, measured, None if all(is_lone) else finished, n_sums, True
        )
        return {problems[number]: result for number, result in sorted(results.items())}

    def changed(
        self, change: Callable[[int, dict], dict], in_runs: bool = False
    ) -> "Blocks":
        """The blocks with the arrays replaced that ``change`` returns for a dataset's number and a block's arrays.

        ``in_runs`` then joins each task's blocks of a dataset, ``BLOCKS_PER_RUN`` at a time. That leaves a gathered
        dataset with a lone block; the others keep their counts as upper bounds.
        """
        run_length = BLOCKS_PER_RUN if in_runs else 1

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stored = (
                pair
                for batch in batches
                for pair in zip(batch["dataset"].to_pylist(), batch["arrays"])
            )
            for dataset, own in groupby(stored, key=itemgetter(0)):
                read = (pickle.loads(arrays.as_buffer()) for _, arrays in own)
                for run in batched(
                    (block | change(dataset, block) for block in read), run_length
                ):
                    arrays = pickle.dumps(_concat_blocks(run))
                    yield pa.record_batch(
                        {"dataset": pa.array([dataset], pa.int32()), "arrays": [arrays]}
                    )

        counts = [
            1 if in_runs and dataset in self.gathered else count
            for dataset, count in enumerate(self.counts)
        ]
        return replace(
            self,
            table=materialize(self.table.mapInArrow(rewrite, self.table.schema)),
            counts=counts,
        )

    def carrying[State](
        self,
        states: Mapping[FitProblem, State],
        carry: Callable[[State, Part], np.ndarray],
    ) -> "Blocks":
        """The blocks with the result of ``carry`` stored as each part's ``carried``."""

        def change(dataset: int, block: dict) -> dict:
            own = (problem for problem in states if problem.dataset == dataset)
            return {
                "carried": {
                    problem.fit: carry(
                        states[problem], get_problem_part(block, problem)
                    )
                    for problem in own
                }
            }

        return self.changed(change)

    def solved[State](
        self,
        states: Mapping[FitProblem, State],
        solve: Callable[["Passes", dict[FitProblem, State]], list[Predictor]],
    ) -> dict[FitProblem, Predictor]:
        """Each problem's model from a solver that takes many passes.

        A pass is a job only where there are several blocks to add up. The task that holds a lone block has the
        complete sums, so it goes on to the next pass by itself and reaches the very same model.
        """
        spanning = {
            problem: state
            for problem, state in states.items()
            if self.counts[problem.dataset] > 1
        }
        lone = [problem for problem in states if problem not in spanning]

        def in_tasks() -> dict[FitProblem, Predictor]:
            found = (
                self.solved_alone({it: states[it] for it in lone}, solve).collect()
                if lone
                else []
            )
            for missed in filter(None, (row.missed for row in found)):
                warnings.warn(missed, NotConvergedWarning)
            return {
                lone[row.number]: from_records(pickle.loads(row.model)) for row in found
            }

        def in_jobs() -> dict[FitProblem, Predictor]:
            return dict(zip(spanning, solve(self, spanning))) if spanning else {}

        of_lone, of_spanning = run_concurrently(
            self.table.sparkSession, [in_tasks, in_jobs]
        )
        return of_lone | of_spanning

    def solved_alone[State](
        self,
        states: Mapping[FitProblem, State],
        solve: Callable[["Passes", dict[FitProblem, State]], list[Predictor]],
    ) -> DataFrame:
        """The pickled records of each problem's ``model``, by its ``number``. All must have a lone block."""
        problems = list(states)
        own_states = list(states.values())

        def solve_lone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, part in iter_problem_parts(batch, problems):
                    with warnings.catch_warnings(
                        record=True, action="always"
                    ) as raised:
                        [model] = solve(
                            LonePart(part), {problems[number]: own_states[number]}
                        )
                    missed = "".join(
                        str(it.message)
                        for it in raised
                        if it.category is NotConvergedWarning
                    )
                    stored = pickle.dumps(to_records(model))
                    yield pa.record_batch(
                        {"number": [number], "model": [stored], "missed": [missed]}
                    )

        return self.table.mapInArrow(solve_lone, _SOLUTION_SCHEMA)


class LonePart(NamedTuple):
    """The passes of ``Blocks`` over the one part that a problem has."""

    part: Part

    def total(
        self, states: Mapping, measure: Callable, finish: Callable, n_sums: int = 0
    ) -> dict[FitProblem, np.ndarray]:
        return {
            problem: finish(state, measure(state, self.part).ravel()).ravel()
            for problem, state in states.items()
        }

    def carrying(self, states: Mapping, carry: Callable) -> "LonePart":
        [state] = states.values()
        return LonePart(self.part._replace(carried=carry(state, self.part)))


Passes = Blocks | LonePart


def iter_problem_parts(
    batch: pa.RecordBatch, problems: Sequence[FitProblem]
) -> Iterator[tuple[int, Part]]:
    """Each problem's number with its part of each block of its dataset."""
    numbers = defaultdict(list)
    for number, problem in enumerate(problems):
        numbers[problem.dataset].append(number)
    for dataset, stored in zip(batch["dataset"].to_pylist(), batch["arrays"]):
        block = pickle.loads(stored.as_buffer()) if dataset in numbers else None
        for number in numbers.get(dataset, ()):
            yield number, get_problem_part(block, problems[number])


def get_problem_part(block: dict, problem: FitProblem) -> Part:
    seen = np.flatnonzero(block["folds"] != problem.fit)
    features = block["features"].take(seen, axis=0)
    if problem.view != tuple(range(features.shape[1])):
        features = features.take(problem.view, axis=1)
    carried = block["carried"].get(problem.fit)
    return Part(
        features,
        block["labels"][seen],
        block["draws"][seen],
        block["is_first"],
        carried,
    )


def run_descent[Model: Predictor](
    blocks: Blocks,
    starts: Mapping[FitProblem, Model],
    measure: Callable[[Model, Part], np.ndarray],
    propose: Callable[[Model, np.ndarray], np.ndarray],
    tolerance: float,
    max_passes: int,
    momentum: float = 0.0,
) -> list[Model]:
    """Improve the ``weights`` of models until their objective changes by less than ``tolerance`` of itself.

    ``propose`` turns a model's sums into its objective followed by better weights. A step that does harm is halved.
    """
    fitted = blocks.solved(
        starts,
        partial(_descent_loop, measure, propose, tolerance, max_passes, momentum),
    )
    return [fitted[problem] for problem in starts]


def _descent_loop(
    measure: Callable,
    propose: Callable,
    tolerance: float,
    max_passes: int,
    momentum: float,
    passes: Passes,
    starts: dict[FitProblem, Predictor],
) -> list[Predictor]:
    best = dict(starts)
    trying = dict(starts)
    lowest = dict.fromkeys(starts, np.inf)
    for _ in range(max_passes):
        results = passes.total(trying, measure, propose)
        tried = trying
        trying = {}
        for problem, result in results.items():
            model = tried[problem]
            objective = result[0]
            gain = lowest[problem] - result[0]
            moved = model.weights - best[problem].weights
            weights = model.weights - moved / 2
            if gain >= 0:
                best[problem], lowest[problem] = model, objective
                weights = result[1:].reshape(moved.shape) + momentum * moved
            if abs(gain) > tolerance * abs(objective) + 1e-9:
                trying[problem] = replace(model, weights=weights)
        if not trying:
            return list(best.values())
    warnings.warn(
        f"{len(trying)} fits missed the tolerance {tolerance} in {max_passes} passes.",
        NotConvergedWarning,
    )
    return list(best.values())


def _concat_blocks(run: Sequence[dict]) -> dict:
    if len(run) == 1:
        return run[0]
    rows = {
        name: np.concatenate([block[name] for block in run])
        for name in ("features", "labels", "folds", "draws")
    }
    carried = {
        fit: np.concatenate([block["carried"][fit] for block in run])
        for fit in run[0]["carried"]
    }
    return rows | {
        "is_first": any(block["is_first"] for block in run),
        "carried": carried,
    }


def _serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("draw")
    arrays = {
        "features": to_matrix(rows["features"]),
        "labels": np.asarray(rows[LABEL_COL]),
        "folds": np.asarray(rows[FOLD_COL]),
        "draws": np.asarray(rows["draw"]).view(np.uint64),
        "is_first": key[2].as_py() == 0,
        "carried": {},
    }
    return pa.table({"dataset": pa.array([key[1]]), "arrays": [pickle.dumps(arrays)]})
