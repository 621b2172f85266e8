"""Warehouse storage for the catalog: the main table, its two subsets and the summary tables."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from titlemill.errors import TableNotLoadedError
from titlemill.functions.columns import quoted
from titlemill.operators.frames import union_all, union_labelled
from titlemill.schema import MOVIE, TV_SHOW
from titlemill.sources import datasets, filesystem

log = logging.getLogger(__name__)

TITLES = "titles"
SUBSETS = {"movies": MOVIE, "tv_shows": TV_SHOW}
SUMMARY_TABLES = (
    "summary_by_year",
    "summary_by_country",
    "summary_by_rating",
    "summary_by_genre",
    "summary_top_directors",
)
STANDARD_TABLES = (TITLES, *SUBSETS, *SUMMARY_TABLES)

_SUBSET = "subset"
_PUBLISHED, _DRAFTS = "_manifests", "_drafts"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a load: each dataset's JSON schema and folders, and the databases that expose it as views."""

    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    origin: str | None = None
    databases: list[str] = field(default_factory=list)

    def table_names(self) -> list[str]:
        return sorted(
            [*self.schemas, *SUBSETS] if TITLES in self.schemas else self.schemas
        )

    def with_datasets(
        self, stored_dfs: Mapping[str, DataFrame], folder: str
    ) -> _Manifest:
        schemas = {name: df.schema.json() for name, df in stored_dfs.items()}
        return replace(
            self,
            schemas=self.schemas | schemas,
            folders=self.folders | {name: [folder] for name in stored_dfs},
        )


class Warehouse:
    """Parquet tables under one root folder, supporting a single writer at a time.

    Each title is stored once. ``movies`` and ``tv_shows`` are partitions of ``titles``, so they need no
    extra write and are always consistent with it. Every write goes to a new folder and is committed by a new
    manifest, so a failed load leaves the previous tables readable. Old folders are not deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._draft: _Manifest | None = None

    @contextmanager
    def loading(self, origin: str | None = None) -> Iterator[None]:
        """Publish the block's changes atomically on success. Until then they are visible only to this instance.

        If the last unfinished load wrote titles with the same ``origin``, the block resumes from its draft.
        """
        published = self._latest(_PUBLISHED)
        last_draft = self._latest(_DRAFTS)
        has_unpublished_titles = last_draft.folders.get(
            TITLES
        ) != published.folders.get(TITLES)
        can_resume = (
            origin is not None
            and last_draft.origin == origin
            and has_unpublished_titles
        )
        self._draft = (
            replace(last_draft, databases=published.databases)
            if can_resume
            else replace(published, origin=None)
        )
        try:
            yield
            final_manifest = self._draft
        finally:
            self._draft = None
        self._record(final_manifest)

    def replace_titles(self, titles_df: DataFrame, origin: str | None = None) -> int:
        """Start a new load with these titles. Return the row count, verified against the written files.

        ``origin`` identifies the source data, so that an interrupted load can be resumed.
        """
        folder, stored_df, row_count = self._write_titles(titles_df)
        new_manifest = _Manifest(origin=origin, databases=self._recorded().databases)
        self._record(new_manifest.with_datasets({TITLES: stored_df}, folder))
        return row_count

    def append_titles(self, titles_df: DataFrame, keep: Collection[str] = ()) -> None:
        """Append titles without rewriting existing ones. Derived tables not in ``keep`` are dropped from the load."""
        folder, _, _ = self._write_titles(titles_df.to(self.table(TITLES).schema))
        manifest = self._recorded()
        schemas = {
            name: schema
            for name, schema in manifest.schemas.items()
            if name in (TITLES, *keep)
        }
        folders = {name: manifest.folders[name] for name in schemas} | {
            TITLES: [*manifest.folders[TITLES], folder]
        }
        self._record(replace(manifest, schemas=schemas, folders=folders, origin=None))

    def replace_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Add or replace derived tables in the current load, and return them as read back from storage."""
        folder = _generate_data_path()
        stored_dfs = datasets.write_datasets(
            self.spark, builders, f"{self.folder}/{folder}"
        )
        self._record(self._recorded().with_datasets(stored_dfs, folder))
        return stored_dfs

    def origin(self) -> str | None:
        """Return the source identifier of the stored titles, if their load recorded one."""
        return self._recorded().origin

    def table_names(self) -> list[str]:
        """Return the names of the tables in the current load."""
        return self._recorded().table_names()

    def missing_tables(self) -> list[str]:
        """Return the standard tables missing from the current load. Empty once a load has finished."""
        loaded_names = self.table_names()
        return [name for name in STANDARD_TABLES if name not in loaded_names]

    def table(self, name: str) -> DataFrame:
        """Return a table from the current load. Reading a subset scans only its own partition."""
        manifest = self._recorded()
        if name not in manifest.table_names():
            raise TableNotLoadedError(
                f"table {name} is not part of the current load in {self.folder}"
            )
        return self._tables_in(manifest, _get_dataset_name(name))[name]

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables in the current load by name. ``titles`` and its subsets share one file listing."""
        manifest, tables = self._recorded(), {}
        for dataset in manifest.schemas:
            tables |= self._tables_in(manifest, dataset)
        return tables

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table, counted from storage."""
        count_dfs = {
            name: df.selectExpr("count(*) AS row_count")
            for name, df in self.tables().items()
        }
        return union_labelled(count_dfs, "table_name")

    def unused_folders(self) -> list[str]:
        """List the folders of earlier and failed loads, which can be deleted once no query is reading them."""
        manifests = self._latest(_PUBLISHED), self._latest(_DRAFTS)
        referenced = {
            folder
            for manifest in manifests
            for folders in manifest.folders.values()
            for folder in folders
        }
        data_folders = (
            f"data/{name}"
            for name in filesystem.list_names(self.spark, f"{self.folder}/data")
        )
        return sorted(
            f"{self.folder}/{folder}"
            for folder in data_folders
            if folder not in referenced
        )

    def register_views(self) -> None:
        """Register the current load's tables as temporary views, dropping stale views of missing standard tables."""
        self._drop_views(self.missing_tables())
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def register_in_catalog(self, database: str) -> None:
        """Register the tables as views for every session that shares the catalog. Later loads update the views."""
        manifest = self._recorded()
        self._record(
            replace(manifest, databases=sorted({*manifest.databases, database}))
        )

    def _write_titles(self, titles_df: DataFrame) -> tuple[str, DataFrame, int]:
        observation = Observation()
        folder = _generate_data_path()
        observed_df = _with_subset(titles_df).observe(
            observation, count("*").alias("rows")
        )
        stored_df = datasets.write_partitioned(
            observed_df, f"{self.folder}/{folder}", TITLES, _SUBSET
        )
        written_count = observation.get["rows"]
        read_count = stored_df.count()
        if written_count != read_count:
            raise OSError(
                f"wrote {written_count} rows to {TITLES} but read back {read_count}"
            )
        log.info("stored %d titles in %s", read_count, self.folder)
        return folder, stored_df, read_count

    def _tables_in(self, manifest: _Manifest, dataset: str) -> dict[str, DataFrame]:
        schema = StructType.fromJson(json.loads(manifest.schemas[dataset]))
        folders = (f"{self.folder}/{folder}" for folder in manifest.folders[dataset])
        df = union_all(
            datasets.read_dataset(self.spark, folder, dataset, schema)
            for folder in folders
        )
        if dataset != TITLES:
            return {dataset: df}
        tables = {TITLES: df} | {
            name: df.filter(f"{_SUBSET} = '{name}'") for name in SUBSETS
        }
        return {name: table_df.drop(_SUBSET) for name, table_df in tables.items()}

    def _drop_views(self, names: Collection[str]) -> None:
        for name in names:
            self.spark.catalog.dropTempView(name)

    def _recorded(self) -> _Manifest:
        return self._draft or self._latest(_PUBLISHED)

    def _latest(self, kind: str) -> _Manifest:
        """Return the latest manifest, skipping empty files left by jobs that were killed mid-write."""
        file_names = sorted(
            filesystem.list_names(self.spark, f"{self.folder}/{kind}"), reverse=True
        )
        contents = (
            filesystem.read_text(self.spark, f"{self.folder}/{kind}/{name}")
            for name in file_names
        )
        return _Manifest(**json.loads(next(filter(None, contents), "{}")))

    def _record(self, manifest: _Manifest) -> None:
        previous = self._recorded()
        folder = f"{self.folder}/{_DRAFTS if self._draft else _PUBLISHED}"
        last_version = max(
            (
                int(name.removesuffix(".json"))
                for name in filesystem.list_names(self.spark, folder)
            ),
            default=0,
        )
        filesystem.write_text(
            self.spark,
            f"{folder}/{last_version + 1:010d}.json",
            json.dumps(asdict(manifest)),
        )
        if self._draft:
            self._draft = manifest
            return
        self._drop_views(previous.table_names())
        for database in manifest.databases:
            self._update_database(
                database,
                manifest,
                set(previous.table_names()) - set(manifest.table_names()),
            )

    def _update_database(
        self, database: str, manifest: _Manifest, dropped_tables: Collection[str]
    ) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in dropped_tables:
            self.spark.sql(f"DROP VIEW IF EXISTS {quoted(database)}.{name}")
        root = filesystem.qualified(self.spark, self.folder)
        for name, df in self.tables().items():
            dataset, columns = _get_dataset_name(name), ", ".join(
                map(quoted, df.columns)
            )
            condition = f"{_SUBSET} = '{name}'" if name in SUBSETS else "true"
            paths = [
                f"{root}/{folder}/{dataset}" for folder in manifest.folders[dataset]
            ]
            data_glob = f"{_SUBSET}=*" if dataset == TITLES else "part-*"
            non_empty_paths = [
                path
                for path in paths
                if filesystem.exists(self.spark, f"{path}/{data_glob}")
            ]
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {quoted(column)}"
                for column, data_type in df.dtypes
            )
            selects = [
                f"SELECT {columns} FROM parquet.{quoted(path)} WHERE {condition}"
                for path in non_empty_paths
            ]
            query = " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {query}"
            )


def _generate_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _get_dataset_name(table_name: str) -> str:
    return TITLES if table_name in SUBSETS else table_name


def _with_subset(titles_df: DataFrame) -> DataFrame:
    """Add the ``subset`` partition column.

    Partitioning by ``type`` would turn empty strings into nulls and create a partition for each unexpected type.
    """
    subset_cases = [
        when(col("type") == content_type, name)
        for name, content_type in SUBSETS.items()
    ]
    return titles_df.withColumn(_SUBSET, coalesce(*subset_cases, lit("other")))
