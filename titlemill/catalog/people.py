"""Career summaries and collaboration graph analysis for directors and cast.

People are identified by name, regardless of role. The graph reports require the ``ingest_seq`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_intersect,
    array_position,
    call_function,
    col,
    concat,
    count,
    datediff,
    expr,
    lit,
    when,
)

from titlemill.catalog.measures import is_credited, count_titles_per_entry
from titlemill.functions.text import list_entries
from titlemill.operators import graph
from titlemill.operators.frames import filter_not_null
from titlemill.operators.joins import lookup
from titlemill.operators.ordering import OrderedGroups
from titlemill.operators.pairs import find_frequent_pairs
from titlemill.operators.ranking import top_groups
from titlemill.schema import INGEST_SEQ
from titlemill.sources.scratch import ScratchTable

# A person's role on one title, as bit flags.
DIRECTS, ACTS, DIRECTS_AND_ACTS = 1, 2, 3

GENRE_BITS = 62


def summarize_careers(titles: DataFrame) -> DataFrame:
    """Summarize each person's title count by role, distinct genre count and release year range.

    The most frequent genres are encoded as a bitmask to keep one row per credit. Only the remaining genres
    are exploded into additional rows, so the distinct count is still exact.
    """
    genre_counts = count_titles_per_entry(
        titles.groupBy("listed_in").count(), "listed_in", "genre"
    )
    top_genres = [
        row.genre
        for row in top_groups(genre_counts, "titles", "genre", GENRE_BITS).collect()
    ]

    def set_genre_bit(mask: Column, genre: Column) -> Column:
        bit_index = array_position(lit(top_genres).cast("array<string>"), genre).cast(
            "int"
        )
        return when(
            bit_index > 0,
            mask.bitwiseOR(call_function("shiftleft", expr("1L"), bit_index)),
        ).otherwise(mask)

    with_genres = _with_roles(titles).withColumn("genres", list_entries("listed_in"))
    rare_genres = array_append(
        F.filter("genres", lambda genre: ~genre.isin(top_genres)),
        lit(None).cast("string"),
    )
    credits = (
        with_genres.withColumns(
            {
                "bits": aggregate("genres", expr("0L"), set_genre_bit),
                "uncommon": rare_genres,
            }
        )
        .selectExpr(
            "release_year",
            "bits",
            "members",
            "roles",
            "explode_outer(uncommon) AS genre",
        )
        .selectExpr(
            "release_year",
            "bits",
            "genre",
            "roles",
            "posexplode_outer(members) AS (index, person)",
        )
        .filter("person IS NOT NULL")
    )
    agg_exprs = [
        "count_if(genre IS NULL) AS titles",
        f"count_if(genre IS NULL AND roles[index] != {ACTS}) AS directed",
        f"count_if(genre IS NULL AND roles[index] != {DIRECTS}) AS acted",
        "bit_count(bit_or(bits)) + count(DISTINCT genre) AS genres",
        "min(release_year) AS first_title_year",
        "max(release_year) AS latest_title_year",
    ]
    return credits.groupBy("person").agg(*map(expr, agg_exprs))


def build_director_timeline(titles: DataFrame) -> DataFrame:
    """Number the dated titles of each ``director`` value by ``date_added``, with the days since the previous title."""
    dated_titles = filter_not_null(titles.filter(is_credited("director")), "date_added")
    timelines = OrderedGroups(
        dated_titles.select("show_id", "director", "date_added"),
        "director",
        ["date_added", "show_id"],
    )
    return timelines.with_neighbours(timelines.rows, "date_added").select(
        "show_id",
        "director",
        "date_added",
        col("position").alias("title_no"),
        datediff("date_added", "previous").alias("days_since_previous"),
        col("group_size").alias("director_titles"),
    )


def find_frequent_collaborators(titles: DataFrame, min_titles: int = 2) -> DataFrame:
    """Find pairs of people who share at least ``min_titles`` titles, and count those where one directed the other."""

    def is_director_actor_pair(role_a: Column, role_b: Column) -> Column:
        return role_a.bitwiseOR(role_b) == DIRECTS_AND_ACTS

    title_members = _with_roles(titles).select(
        col(INGEST_SEQ).alias("group"), "members", "roles"
    )
    pairs = find_frequent_pairs(title_members, min_titles, is_director_actor_pair)
    return pairs.toDF("person_a", "person_b", "shared_titles", "directed_titles")


def find_collaboration_components(titles: DataFrame) -> DataFrame:
    """Find each person's connected component, labeled with its lexicographically smallest name."""
    people = ScratchTable(graph.components(_build_network(titles)), "components").rows
    component_stats = people.groupBy("component").agg(
        F.min("name").alias("group_name"),
        count("*").alias("group_people"),
        F.sum("groups_led").alias("group_titles"),
    )
    with_stats = lookup(
        people, ScratchTable(component_stats, "groups"), ["component"], "name"
    )
    return with_stats.selectExpr(
        "name AS person", "group_name", "group_people", "group_titles"
    )


def compute_collaboration_distance(titles: DataFrame) -> DataFrame:
    """Compute each person's degrees of separation from the person with the most titles."""
    network = _build_network(titles)
    source_node = top_groups(network.nodes, "groups", "name", 1)
    return graph.distances(network, source_node).toDF("person", "titles", "distance")


def compute_pagerank(
    titles: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each person with at least one collaborator."""
    return graph.pagerank(_build_network(titles), iterations, damping).toDF(
        "person", "collaborators", "score"
    )


def _build_network(titles: DataFrame) -> graph.Network:
    return graph.Network(
        titles.select(INGEST_SEQ, list_entries("director", "cast")).toDF(
            "group", "names"
        )
    )


def _with_roles(titles: DataFrame) -> DataFrame:
    """Add a ``members`` array of the distinct people on each title and a parallel ``roles`` array."""
    with_credits = titles.withColumns(
        {"directors": list_entries("director"), "actors": list_entries("cast")}
    )
    names_by_role = {
        DIRECTS: array_except("directors", "actors"),
        ACTS: array_except("actors", "directors"),
        DIRECTS_AND_ACTS: array_intersect("actors", "directors"),
    }
    with_role_arrays = with_credits.withColumns(
        {f"role_{role}": names for role, names in names_by_role.items()}
    )
    members = concat(*[f"role_{role}" for role in names_by_role])
    roles = concat(
        *[expr(f"array_repeat({role}, size(role_{role}))") for role in names_by_role]
    )
    return with_role_arrays.withColumns({"members": members, "roles": roles})
