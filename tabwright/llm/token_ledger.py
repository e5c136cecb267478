"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A batch tokenizes only its own documents. It writes an entry of +1 document and +n tokens for each, and retracts
the existing counts of the ids that it updates or deletes. The new totals are the previous totals plus these
entries, so old texts are never reread. Entries are periodically compacted into a snapshot, so the data read per
batch scales with the size of the corpus rather than the length of its history.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.functions.columns import union_all
from tabwright.llm.batches import apply_text_udf, broadcast_lazy
from tabwright.llm.columns import text_or_empty
from tabwright.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    Vocabulary,
    read_tokenizer_definition,
)
from tabwright.sources.storage import resolve_hadoop_path, is_write_complete

GROUP_KEYS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)
ENTRIES_SCHEMA = f"doc_id long, {TOTALS_SCHEMA}"


class Commit(NamedTuple):
    attempt: str
    batch_id: str


def tokenizer_version(tokenizer_file: str) -> str:
    """Return the file stem plus a content hash, so counts from different revisions of a file are never mixed."""
    return f"{Path(tokenizer_file).stem}@{hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()[:12]}"


@dataclass(frozen=True)
class TokenLedger:
    """A single-writer token ledger stored in a directory shared by all executors.

    Each batch attempt writes Parquet to a new subdirectory, then commits by creating an empty marker file in
    ``log``. Commits are therefore atomic, and an interrupted attempt can safely be retried.

    A batch reads one snapshot and the entries of fewer than ``batches_per_snapshot`` batches. This setting does
    not affect results and may be changed between runs.
    """

    spark: SparkSession
    folder: str
    batches_per_snapshot: int = 32

    def commit(
        self,
        batch_id: str,
        tokenizer_files: Sequence[str] = (),
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if ``batch_id`` was already committed.

        ``upserts`` holds the ``doc_id``, ``source``, ``lang`` and ``text`` of new and updated documents, and is counted
        with each tokenizer. ``deletes`` holds ``doc_id``. An id in either has its previous counts retracted for all
        tokenizers; if it is in both, the upsert wins. Other columns are ignored, and an empty batch changes no totals.

        A null text has no tokens. A null source or language forms its own group. Duplicate rows are each counted and
        later retracted together. A row with a null id is counted but cannot be updated. Deleting an unknown id is a
        no-op.
        """
        if upserts is not None and not tokenizer_files:
            raise ValueError(
                "Name at least one tokenizer file to count the documents with."
            )
        commits = self.commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False

        existing_entries, n_since_snapshot = self._held(commits)
        entries = [self._read([], "entries", ENTRIES_SCHEMA)]
        changed_ids = [
            df.selectExpr("bigint(doc_id) as doc_id")
            for df in (upserts, deletes)
            if df is not None
        ]
        if commits and changed_ids:
            entries.append(_build_retractions(existing_entries, union_all(changed_ids)))
        if upserts is not None:
            entries += [
                _count_tokens(upserts, file) for file in dict.fromkeys(tokenizer_files)
            ]

        commit = Commit(uuid.uuid4().hex, batch_id)
        union_all(entries).write.parquet(self._path(commit, "entries"))
        deltas = self._read([commit], "entries", ENTRIES_SCHEMA)
        previous_totals = self._read(commits[-1:], "totals", TOTALS_SCHEMA)
        _compute_net_totals(
            previous_totals.unionByName(deltas.drop("doc_id")), GROUP_KEYS
        ).write.parquet(self._path(commit, "totals"))
        if n_since_snapshot + 1 >= self.batches_per_snapshot:
            _compute_net_totals(
                existing_entries.unionByName(deltas), ("doc_id", *GROUP_KEYS)
            ).write.parquet(self._path(commit, "snapshot"))

        marker_name = f"{len(commits):010d}_{commit.attempt}_{quote(batch_id, safe='')}"
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/log/{marker_name}"
        )
        file_system.create(marker_path, False).close()
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty source, language and tokenizer version group."""
        return self._read(self.commits()[-1:], "totals", TOTALS_SCHEMA)

    def commits(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        file_system, log_dir = resolve_hadoop_path(self.spark, f"{self.folder}/log")
        markers = file_system.listStatus(log_dir) if file_system.exists(log_dir) else []
        marker_fields = [
            name.split("_", 2)
            for name in sorted(marker.getPath().getName() for marker in markers)
        ]
        if [int(sequence_number) for sequence_number, _, _ in marker_fields] != list(
            range(len(marker_fields))
        ):
            raise RuntimeError(
                f"The log of {self.folder} has a gap, or two writers have committed at once."
            )
        return [
            Commit(attempt, unquote(batch_id)) for _, attempt, batch_id in marker_fields
        ]

    def _held(self, commits: Sequence[Commit]) -> tuple[DataFrame, int]:
        """Return the latest snapshot unioned with the entries of later batches, and the number of those batches."""
        recent_commits = list(
            takewhile(
                lambda commit: not is_write_complete(
                    self.spark, self._path(commit, "snapshot")
                ),
                reversed(commits),
            )
        )
        snapshot = self._read(
            commits[: len(commits) - len(recent_commits)][-1:],
            "snapshot",
            ENTRIES_SCHEMA,
        )
        return snapshot.unionByName(
            self._read(recent_commits, "entries", ENTRIES_SCHEMA)
        ), len(recent_commits)

    def _path(self, commit: Commit, table: str) -> str:
        return f"{self.folder}/batches/{commit.attempt}/{table}"

    def _read(self, commits: Sequence[Commit], table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self._path(commit, table) for commit in commits)
        )


def _count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    get_vocabulary = broadcast_lazy(
        docs.sparkSession,
        Vocabulary,
        definition=read_tokenizer_definition(tokenizer_file),
    )

    def count_batch(texts: list[str]) -> list:
        return [get_vocabulary().encode(texts).value_lengths().to_numpy()]

    return docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer_version(tokenizer_file)).alias("tokenizer_version"),
        lit(1).cast("long").alias("n_docs"),
        apply_text_udf(
            text_or_empty("text"), "n_tokens long", count_batch, ENCODING_SLICE_BYTES
        )["n_tokens"].alias("n_tokens"),
    )


def _build_retractions(existing_entries: DataFrame, ids: DataFrame) -> DataFrame:
    current_counts = _compute_net_totals(
        existing_entries.join(ids.distinct(), "doc_id", "left_semi"),
        ("doc_id", *GROUP_KEYS),
    )
    return current_counts.withColumns(
        {name: -col(name) for name in ("n_docs", "n_tokens")}
    )


def _compute_net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = entries.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return totals.where("n_docs != 0")
