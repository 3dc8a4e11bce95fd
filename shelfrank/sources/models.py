"""Versioned storage for factor models, with a pointer to the version being served.

    <store>/version=<name>/visitor_factors.parquet    id, code and factor vector per visitor
    <store>/version=<name>/item_factors.parquet       id, code and factor vector per item
    <store>/version=<name>/manifest.json              training metadata and save time
    <store>/published-<number>.json                   highest number points to the served version

Versions are immutable, so a job reads a consistent model while a newer one is published. A delta
version contains only changed rows; its manifest lists the versions it builds on.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_now
from shelfrank.operators.id_maps import upsert_rows
from shelfrank.schemas import ENTITIES, ITEM, VISITOR, Entity, Factors
from shelfrank.session import run_concurrently
from shelfrank.sources.files import Folder
from shelfrank.sources.tables import table_path


class ModelNotLoadedError(FileNotFoundError):
    """No complete model exists at the expected location."""


class CorruptModelError(ValueError):
    """A stored model is unreadable, has duplicate ids or codes, or has invalid vectors."""


@dataclass(frozen=True)
class StoredModel:
    """A directory of factor tables, each holding an id map and the factor vectors for its ids."""

    spark: SparkSession
    path: str
    version: str

    def manifest(self) -> dict[str, Any]:
        """Return the metadata saved with the model, or an empty dict if there is none."""
        folder = Folder(self.spark, self.path)
        return (
            _read_metadata(folder, "manifest.json")
            if folder.holds("manifest.json")
            else {}
        )

    def layers(self) -> list[str]:
        """Return the versions this one builds on: the full snapshot, then any deltas."""
        return self.manifest().get("builds_on", [])

    def factors(self, entity: Entity) -> DataFrame:
        """Read the factor table for ``entity``, upserting any deltas into the snapshot."""
        layer_paths = [
            f"{self.path.rpartition('/')[0]}/version={name}" for name in self.layers()
        ]
        snapshot, *deltas = (
            self._read(path, entity) for path in [*layer_paths, self.path]
        )
        if not deltas:
            return snapshot
        indexed_deltas = (
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(deltas)
        )
        latest_cols = (
            F.max_by(name, "layer").alias(name) for name in (entity.code, "factors")
        )
        updates = (
            reduce(DataFrame.unionByName, indexed_deltas)
            .groupBy(entity.id)
            .agg(*latest_cols)
        )
        return upsert_rows(snapshot, updates, entity)

    def both(self) -> Factors:
        """Read the visitor and item factor tables."""
        return Factors(self.factors(VISITOR), self.factors(ITEM))

    def verify(self) -> StoredModel:
        """Validate that ids and codes are unique and all vectors are finite and of equal length."""
        lengths = run_concurrently(
            self.spark, *(partial(self._inspect, entity) for entity in ENTITIES)
        )
        if len(set.union(*lengths)) > 1:
            raise CorruptModelError(f"vectors differ in length in {self.path}")
        return self

    def _read(self, path: str, entity: Entity) -> DataFrame:
        if not Folder(self.spark, path).holds(f"{entity.factor_table}.parquet"):
            raise ModelNotLoadedError(
                f"model not loaded: no {entity.factor_table} in {path}"
            )
        return self.spark.read.parquet(table_path(path, entity.factor_table))

    def _inspect(self, entity: Entity) -> set[int]:
        agg_exprs = [
            "count(*)",
            f"count(DISTINCT {entity.id})",
            f"count(DISTINCT {entity.code})",
            "count_if(forall(factors, element -> abs(element) < double('Infinity')))",
            "min(size(factors))",
            "max(size(factors))",
        ]
        try:
            n_rows, n_ids, n_codes, n_finite, *lengths = (
                self.factors(entity).selectExpr(*agg_exprs).first()
            )
        except (Py4JJavaError, PySparkException) as error:
            raise CorruptModelError(
                f"cannot read {entity.factor_table} in {self.path}"
            ) from error
        if not n_rows == n_ids == n_codes:
            raise CorruptModelError(f"{entity.name} ids or codes repeat in {self.path}")
        if n_finite != n_rows:
            raise CorruptModelError(
                f"{entity.name} vectors are null or not finite in {self.path}"
            )
        return set(lengths) if n_rows else set()


class ModelStore:
    """A registry of model versions under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def versions(self) -> list[str]:
        """List the committed versions, sorted by name."""
        return self._folder.names("version=")

    def save(
        self, model: Factors, version: str | None = None, **metadata: Any
    ) -> StoredModel:
        """Atomically save a version, skipping the write if it already exists."""
        version = version or f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if not self._folder.holds(f"version={version}"):
            with self._folder.creating(f"version={version}") as path:
                writes = (
                    partial(_write_factors, path, *args)
                    for args in zip(ENTITIES, model)
                )
                run_concurrently(self._spark, *writes)
                manifest = {"version": version, "saved_at": utc_now(), **metadata}
                Folder(self._spark, path).write_note("manifest.json", manifest)
        return self.open(version)

    def save_changes(
        self, base: StoredModel, updates: Factors, version: str, **metadata: Any
    ) -> StoredModel:
        """Save a delta version containing only the rows to upsert into ``base``."""
        return self.save(
            updates, version, builds_on=[*base.layers(), base.version], **metadata
        )

    def publish(self, version: str) -> None:
        """Set ``version`` as the served version. Publish an earlier version to roll back."""
        if self.open(version).version != self.published_version():
            sequence_no = (
                int(max(self._publications(), default="0").removesuffix(".json")) + 1
            )
            metadata = {"version": version, "published_at": utc_now()}
            self._folder.write_note(f"published-{sequence_no:08d}.json", metadata)

    def published_version(self) -> str | None:
        """Return the name of the served version, or None if nothing is published."""
        suffixes = self._publications()
        return (
            _read_metadata(self._folder, f"published-{suffixes[-1]}")["version"]
            if suffixes
            else None
        )

    def open(self, version: str | None = None) -> StoredModel:
        """Return a version (by default the served one) without validating it."""
        version = version or self.published_version()
        if version is None or not self._folder.holds(f"version={version}"):
            requested = f"version {version}" if version else "published model"
            raise ModelNotLoadedError(
                f"model not loaded: no {requested} in {self.path}"
            )
        return StoredModel(self._spark, f"{self.path}/version={version}", version)

    def load(self, version: str | None = None) -> StoredModel:
        """Validate and return a version (by default the served one)."""
        return self.open(version).verify()

    def _publications(self) -> list[str]:
        return self._folder.names("published-")


def open_model_store(spark: SparkSession, output_dir: str) -> ModelStore:
    """Return the model store under a job's ``output_dir``."""
    return ModelStore(spark, f"{output_dir}/models")


def load_model(spark: SparkSession, location: str) -> StoredModel:
    """Load a model from a directory of factor tables, or the published version of a model store.

    Raises ModelNotLoadedError if ``location`` is neither.
    """
    folder = Folder(spark, location)
    item_table = f"{ITEM.factor_table}.parquet"
    if not folder.holds(item_table):
        return ModelStore(spark, location).load()
    if folder.holds("manifest.json"):
        version = _read_metadata(folder, "manifest.json")["version"]
        return StoredModel(spark, folder.path, version).verify()
    return StoredModel(
        spark, folder.path, f"deployed-{folder.modified_millis(item_table)}"
    )


def _read_metadata(folder: Folder, name: str) -> dict[str, Any]:
    try:
        return folder.read_note(name)
    except (Py4JJavaError, ValueError) as error:
        raise CorruptModelError(f"cannot read {name} in {folder.path}") from error


def _write_factors(path: str, entity: Entity, rows: DataFrame) -> None:
    factors_df = rows.select(entity.id, entity.code, "factors")
    # Float values rarely repeat, so dictionary encoding only adds overhead.
    writer = factors_df.write.option("parquet.enable.dictionary", False)
    writer.parquet(table_path(path, entity.factor_table))
