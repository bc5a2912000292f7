"""Materialised stage tables of the batch job over one folder of input tables.

Each stage is written as Parquet under a folder of the shared checkpoint folder and read
back. Later stages start from the written table, so lineage stays short, a lost executor
only re-runs the current stage, and several reports reuse one cleaning and split.

The folder is keyed by the location, size and time of the catalogue's and the play log's files,
as Spark lists them, and the code version; a stage that reads other tables is keyed by their files
as well. So changed input is never answered from old tables, and new live plays leave the tables
and models made from the play log alone. The files are listed once per query: a job that calls
another passes its :class:`Stages` on in place of the folder. A stage is reused only when its write
committed (``_SUCCESS``); a rerun of the job, in this session or a later one, skips such stages.
"""

from __future__ import annotations

import hashlib
import posixpath
import threading
from functools import lru_cache
from pathlib import Path
from typing import Callable

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import cleaning, split
from cadenza.operators.dictionary import encode, id_dictionary
from cadenza.session import shared_dir
from cadenza.sources.schemas import CATALOG_UPDATES_TABLE, RAW_TABLES
from cadenza.sources.tables import read_raw, write_scores, write_table

HISTORY_CAP = 100
MIN_TRAIN_PLAYS = 5
TRAINING_TABLES = ("interactions", "tracks")

_REGISTRY: dict[tuple[str, str], "Stages"] = {}
_LOCK = threading.Lock()


class Stages:
    """Lazily built, written and memoised stage tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, files: dict[str, str]):
        self.spark = spark
        self.data_dir = data_dir
        self._files = files
        key = _digest(_code_version(), data_dir, *(files.get(name, "") for name in TRAINING_TABLES))
        self.training_key = key
        self.out_dir = posixpath.join(shared_dir(spark).rstrip("/"), "cadenza", f"stages-{key}")
        self._tables: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}
        # Stages build on each other, so one re-entrant lock serialises concurrent callers.
        self._lock = threading.RLock()

    # -- plumbing -------------------------------------------------------------------
    def path(self, name: str) -> str:
        return posixpath.join(self.out_dir, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def committed(self, path: str) -> bool:
        """Whether a write to ``path`` finished (its commit marker exists)."""
        try:
            self.spark.read.text(posixpath.join(path, "_SUCCESS")).schema
            return True
        except AnalysisException:
            return False

    def stage(self, name: str, build: Callable[[], DataFrame],
              schema=None, reads: tuple[str, ...] = ()) -> DataFrame:
        """Write ``build()`` once as stage ``name`` (cast to ``schema`` when given, as
        for the fixed (id, id, float) serving tables) and return the written table.
        ``reads`` names the input tables besides the catalogue and the play log."""
        if reads:
            name = f"{name}-{_digest(*(self._files.get(table, '') for table in reads))}"
        with self._lock:
            if name not in self._tables:
                path = self.path(name)
                if not self.committed(path):
                    if schema is not None:
                        write_scores(build(), path, schema)
                    else:
                        write_table(build(), path)
                self._tables[name] = self.spark.read.parquet(path)
            return self._tables[name]

    def mark_done(self, path: str) -> None:
        """Record that everything under ``path`` was written (for saved models)."""
        self.spark.createDataFrame([("done",)], "status string").write.mode("overwrite").text(
            posixpath.join(path, "_complete"))

    def done(self, path: str) -> bool:
        return self.committed(posixpath.join(path, "_complete"))

    def memo(self, name: str, build: Callable[[], object]) -> object:
        """Memoise a non-table result (a fitted model, a summary) for this input."""
        with self._lock:
            if name not in self._objects:
                self._objects[name] = build()
            return self._objects[name]

    # -- cleaning -------------------------------------------------------------------
    def clean_tracks(self) -> DataFrame:
        return self.stage("clean_tracks", lambda: cleaning.clean_catalog(self.raw("tracks")))

    def clean_plays(self) -> DataFrame:
        return self.stage("clean_plays", lambda: cleaning.clean_play_log(
            self.raw("interactions"), self.clean_tracks()))

    # -- split ----------------------------------------------------------------------
    def split_plays(self) -> DataFrame:
        """Clean plays with ``part``; stored partitioned by part (one folder per period)."""
        for name in split.PARTS:
            self.part(name)
        return self.memo("split", lambda: self.spark.read.parquet(self.path("split")))

    def part(self, name: str) -> DataFrame:
        """Plays of one period, written by themselves: one write of all periods would sort the plays."""
        return self.stage(f"split/part={name}", lambda: split.time_split(self.clean_plays()).where(
            F.col("part") == F.lit(name)).drop("part"))

    # -- dictionaries ---------------------------------------------------------------
    def user_codes(self) -> DataFrame:
        return self.stage("dict_user", lambda: id_dictionary(self.clean_plays(), "user_id"))

    def item_codes(self) -> DataFrame:
        return self.stage("dict_item", lambda: id_dictionary(self.clean_tracks(), "item_id"))

    def genre_codes(self) -> DataFrame:
        return self.stage("dict_genre", lambda: id_dictionary(
            self.clean_tracks().select(F.explode("genres").alias("genre_id")), "genre_id"))

    # -- capped training history ----------------------------------------------------
    def history(self) -> DataFrame:
        """Latest 100 training plays of users with at least 5, with dense codes."""
        def build() -> DataFrame:
            capped = split.active_history(self.part("train"), HISTORY_CAP, MIN_TRAIN_PLAYS)
            coded = encode(capped, self.user_codes(), "user_id", "user_code")
            coded = encode(coded, self.item_codes(), "item_id", "item_code")
            return coded.select("user_id", "item_id", "track_seq", "started_at", "user_code", "item_code")
        return self.stage("history", build)

    def history_max_time(self):
        """Latest ``started_at`` of the history, as a scalar subquery column."""
        return self.history().select(F.max("started_at")).scalar()


def _digest(*parts: str) -> str:
    return hashlib.sha1(" ".join(parts).encode()).hexdigest()[:16]


@lru_cache(maxsize=1)
def _code_version() -> str:
    """Digest of the sources that stage tables depend on: tables of other code are not reused."""
    digest = hashlib.sha1()
    root = Path(__file__).resolve().parent.parent
    for folder in ("functions", "operators", "plans", "sources", "streaming"):
        for path in sorted((root / folder).rglob("*.py")):
            digest.update(path.relative_to(root).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()


def table_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """For each table of an input folder, a digest of its files' paths, sizes and times.

    Spark lists the files, so every kind of path is treated alike; no file is opened.
    """
    names = "|".join([*RAW_TABLES, CATALOG_UPDATES_TABLE])
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        posixpath.join(data_dir.rstrip("/"), "{" + names.replace("|", ",") + "}.parquet"))
    states = listed.groupBy(F.regexp_extract("path", rf"/({names})\.parquet", 1).alias("name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"))
    return {r.name: f"{r.n} {r.h}" for r in states.collect()}


def stages_for(spark: SparkSession, data_dir: str | Stages) -> Stages:
    """The memoised stages of an input folder as its files are now, or the given stages."""
    if isinstance(data_dir, Stages):
        return data_dir
    files = table_files(spark, data_dir)
    known = (spark.sparkContext.applicationId, _digest(data_dir, *(f"{k}={v}" for k, v in sorted(files.items()))))
    with _LOCK:
        if known not in _REGISTRY:
            _REGISTRY[known] = Stages(spark, data_dir, files)
        return _REGISTRY[known]
