"""Plans that publish tables and datasets and query them with SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from titlemill.catalog import analyses, discovery, summaries
from titlemill.jobs import sql, steps, verification
from titlemill.operators.frames import union_labelled
from titlemill.plans import inputs
from titlemill.schema import LIST_COLUMNS
from titlemill.sources.datasets import write_dataset, write_datasets
from titlemill.sources.scratch import ScratchTable
from titlemill.sources.warehouse import SUBSETS, TITLES, Warehouse

# Default statement for ``run_sql``: each rating's yearly share of recently added movies.
RECENT_FILMS_BY_RATING = """
    SELECT added_year, rating, count(*) AS films, count(*) / years.movies AS share_of_year
    FROM movies JOIN summary_by_year AS years USING (added_year)
    WHERE added_year >= :first_year
    GROUP BY added_year, rating, years.movies
"""
RECENT_FILMS_PARAMETERS = {"first_year": 2015}


def write_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned catalog as CSV, unordered to avoid a sort, and read it back."""
    return write_dataset(
        inputs.titles(spark, data_dir),
        inputs.output_folder(spark, output),
        "titles_csv",
        "csv",
    )


def publish_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the main table, validate its row count and read it back."""
    return _with_titles(spark, data_dir, output).table(TITLES)


def publish_subsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the movie and TV show tables and return their union."""
    warehouse = _with_titles(spark, data_dir, output)
    return union_labelled(
        {name: warehouse.table(name) for name in SUBSETS}, "table_name"
    )


def publish_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all five summary tables from the main table and return each row's label and count."""
    summary_tables = steps.load_summaries(_with_titles(spark, data_dir, output))
    counts = {
        name: df.selectExpr(
            f"string({df.columns[0]}) AS label", f"{df.columns[1]} AS titles"
        )
        for name, df in summary_tables.items()
    }
    return union_labelled(counts, "table_name")


def replace_title_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the prior export, overwrite it with the current one and return the union of the three title tables."""
    warehouse = inputs.warehouse(spark, output)
    for name in (inputs.PRIOR_EXPORT, inputs.CURRENT_EXPORT):
        warehouse.replace_titles(inputs.titles(spark, data_dir, name))
    combined_df = union_labelled(
        {name: warehouse.table(name) for name in (TITLES, *SUBSETS)}, "table_name"
    )
    return combined_df.select(
        "table_name", "show_id", "type", "title", "rating", "date_added"
    )


def summary_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the summary of titles added per year and type."""
    return _publish_summary(spark, data_dir, output, "summary_by_year")


def summary_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the summary of the top 20 countries by title count, including co-productions."""
    return _publish_summary(spark, data_dir, output, "summary_by_country")


def summary_by_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the summary of titles per audience rating."""
    return _publish_summary(spark, data_dir, output, "summary_by_rating")


def summary_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the summary of the top 20 genres by title count."""
    return _publish_summary(spark, data_dir, output, "summary_by_genre")


def summary_top_directors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the summary of the top 20 director credits by title count."""
    return _publish_summary(spark, data_dir, output, "summary_top_directors")


def publish_link_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each list column's link table (one row per title and entry) and return the union of all four."""
    scratch = ScratchTable(
        inputs.titles(spark, data_dir).select("show_id", *LIST_COLUMNS), "lists"
    )
    builders = {
        f"links_{name}": partial(discovery.link_table, scratch.rows, name)
        for name in LIST_COLUMNS
    }
    link_tables = inputs.warehouse(spark, output).replace_tables(builders)
    scratch.drop()
    return union_labelled(
        dict(zip(LIST_COLUMNS, link_tables.values(), strict=True)), "field"
    ).select("show_id", "field", "position", "entry")


def export_bundle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the nine analyses as CSV for spreadsheets, bypassing the warehouse, and return their dimensions."""
    titles = ScratchTable(
        inputs.titles(spark, data_dir).drop("title", "cast", "description"), "titles"
    )
    builders = analyses.get_analysis_builders(
        titles.rows,
        steps.materialize_title_counts(titles.rows),
        summaries.by_genre(titles.rows),
    )
    datasets = write_datasets(
        spark, builders, f"{inputs.output_folder(spark, output)}/bundle", "csv"
    )
    titles.drop()
    sizes = {
        name: df.selectExpr(
            f"{len(df.columns)} AS column_count", "count(*) AS row_count"
        )
        for name, df in datasets.items()
    }
    return union_labelled(sizes, "dataset")


def verify_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, check id uniqueness and reconcile the subsets and summaries with the main table."""
    return verification.verify_warehouse(_with_all_tables(spark, data_dir, output))


def run_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statement: str = RECENT_FILMS_BY_RATING,
    parameters: Mapping[str, object] = RECENT_FILMS_PARAMETERS,
) -> DataFrame:
    """Load the warehouse and run one parameterized SQL statement against it."""
    return sql.run_sql(_with_all_tables(spark, data_dir, output), statement, parameters)


def business_sql_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, run the 12 business SQL queries and return control totals for each result."""
    folder = inputs.output_folder(spark, output)
    warehouse = _with_all_tables(spark, data_dir, folder)
    return sql.compute_control_totals(
        sql.run_script(
            warehouse, sql.load_business_script(), f"{folder}/business_questions"
        )
    )


def _with_titles(spark: SparkSession, data_dir: str, output: str | None) -> Warehouse:
    warehouse = inputs.warehouse(spark, output)
    warehouse.replace_titles(inputs.titles(spark, data_dir))
    return warehouse


def _with_all_tables(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    warehouse = inputs.warehouse(spark, output)
    steps.load_warehouse(inputs.titles(spark, data_dir), warehouse)
    return warehouse


def _publish_summary(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    """Publish one summary directly from the export, so that only the required columns are read."""
    builder = partial(summaries.SUMMARIES[name], inputs.titles(spark, data_dir))
    return inputs.warehouse(spark, output).replace_tables({name: builder})[name]
