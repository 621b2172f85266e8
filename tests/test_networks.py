"""Compare pair counts, graph algorithms, similar titles and frequent genre sets with brute-force Python results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from titlemill.catalog import countries, discovery, people
from titlemill.functions.text import list_entries
from titlemill.operators import graph, joins, kernels, link_blocks, pairs, similarity
from titlemill.plans import inputs
from titlemill.session import temporary_settings

from .helpers import assert_same_rows, collect_tuples, make_titles_df


def make_synthetic_credits():
    """Return (directors, cast) for each synthetic title.

    Covers a hub, overlapping and duplicate large casts, a chain, disconnected components and an isolated node.
    """
    rng = random.Random(5)
    names = [f"p{i:02d}" for i in range(60)]
    credits = [(["hub"], rng.sample(names, 3)) for _ in range(40)]
    credits += [
        (rng.sample(names, 2), rng.sample(names, size)) for size in (9, 15, 15, 30, 30)
    ]
    credits += [credits[-1], (["p00", "p01"], ["p00", "p01", "p02"])]
    credits += [([], [f"link{i}", f"link{i + 1}"]) for i in range(6)] + [
        ([], ["link0", "p00"])
    ]
    credits += [(["isle0"], [f"isle{i}" for i in range(12)])] * 2 + [
        (["loner"], ["loner"]),
        ([], []),
    ]
    return credits


CREDITS = make_synthetic_credits()
CASTS = [{*directors, *cast} for directors, cast in CREDITS]
COLLABORATORS = defaultdict(set)
for one, other in (pair for cast in CASTS for pair in permutations(cast, 2)):
    COLLABORATORS[one].add(other)
TITLE_COUNTS = Counter(person for cast in CASTS for person in cast)


def shortest_distances_from(source):
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            neighbor
            for person in frontier
            for neighbor in COLLABORATORS.get(person, ())
        } - set(distances)
    return distances


@pytest.fixture(params=["as small data", "as large data"])
def titles(request, spark, monkeypatch):
    """Yield the synthetic titles under small-data or large-data settings.

    The large-data variant lowers limits to force long-list handling, hub splitting and hash collisions,
    and disables broadcasting.
    """
    settings = {}
    if request.param == "as large data":
        monkeypatch.setattr(pairs, "LONG_LIST", 5)
        monkeypatch.setattr(pairs, "TINY_LIST", 2)
        monkeypatch.setattr(pairs, "HUB_LISTS", 3)
        monkeypatch.setattr(graph, "SINGLE_LEVELS", 3)
        monkeypatch.setattr(graph, "BLOCK_MEMBERSHIPS", 6)
        monkeypatch.setattr(graph, "GROUPS_PER_PART", 4)
        monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 20)
        monkeypatch.setattr(link_blocks, "BLOCK_PAIRS", 50)
        monkeypatch.setattr(
            graph, "hash_name", lambda name, attempt: xxhash64(lit(attempt), name) % 400
        )
        settings = {
            joins.BROADCAST_SETTING: -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        }
    with temporary_settings(spark, settings):
        yield make_titles_df(
            spark,
            [
                {"director": ",".join(directors), "cast": ",".join(cast)}
                for directors, cast in CREDITS
            ],
        )


def test_frequent_collaborators(titles):
    shared_counts = Counter()
    directed_counts = Counter()
    for (directors, cast), credited_people in zip(CREDITS, CASTS, strict=True):
        for a, b in combinations(sorted(credited_people), 2):
            shared_counts[a, b] += 1
            directed_counts[a, b] += (a in directors and b in cast) or (
                b in directors and a in cast
            )
    expected = [
        (*pair, count, directed_counts[pair])
        for pair, count in shared_counts.items()
        if count >= 2
    ]
    assert_same_rows(
        collect_tuples(people.find_frequent_collaborators(titles)), expected
    )


def test_collaboration_components(titles):
    components = {
        person: set(shortest_distances_from(person)) for person in TITLE_COUNTS
    }
    expected = [
        (
            person,
            min(members),
            len(members),
            sum(bool(cast & members) for cast in CASTS),
        )
        for person, members in components.items()
    ]
    assert_same_rows(
        collect_tuples(people.find_collaboration_components(titles)), expected
    )


def test_collaboration_distance(titles):
    distances = shortest_distances_from("hub")
    expected = [
        (person, count, distances.get(person)) for person, count in TITLE_COUNTS.items()
    ]
    assert_same_rows(
        collect_tuples(people.compute_collaboration_distance(titles)), expected
    )


def test_pagerank(titles):
    iterations = graph.CHECKPOINT_INTERVAL + 1
    scores = dict.fromkeys(COLLABORATORS, 1 / len(COLLABORATORS))
    for _ in range(iterations):
        inflow = {
            person: sum(
                scores[neighbor] / len(COLLABORATORS[neighbor])
                for neighbor in COLLABORATORS[person]
            )
            for person in scores
        }
        scores = {
            person: 0.15 / len(scores) + 0.85 * inflow[person] for person in scores
        }
    expected = [
        (person, len(COLLABORATORS[person]), score) for person, score in scores.items()
    ]
    assert_same_rows(
        collect_tuples(people.compute_pagerank(titles, iterations)), expected
    )


def test_large_cast_avoids_quadratic_pair_expansion(spark):
    cast_size = 30_000
    casts = [",".join(f"p{i}" for i in range(cast_size)), "p1, p2, guest"]
    titles = make_titles_df(spark, [{"cast": cast} for cast in casts])
    assert collect_tuples(people.find_frequent_collaborators(titles)) == [
        ("p1", "p2", 2, 0)
    ]
    expected_similar = [
        (show_id, other_id, 1, 2 / (cast_size + 1))
        for show_id, other_id in (("s1", "s2"), ("s2", "s1"))
    ]
    assert_same_rows(
        collect_tuples(discovery.find_similar_titles(titles)), expected_similar
    )
    pagerank_df = people.compute_pagerank(titles, iterations=1)
    assert dict(collect_tuples(pagerank_df.groupBy("collaborators").count())) == {
        2: 1,
        cast_size: 2,
        cast_size - 1: cast_size - 2,
    }
    assert pagerank_df.agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_scales_to_many_titles_with_same_large_cast(spark):
    copies, cast_size = 3000, 200
    cast = ",".join(f"p{i:03d}" for i in range(cast_size))
    titles = make_titles_df(
        spark, [{"cast": "p000, p001"}, *[{"director": "p000", "cast": cast}] * copies]
    )

    pair_counts_df = (
        people.find_frequent_collaborators(titles)
        .groupBy("shared_titles", "directed_titles")
        .count()
    )
    actor_only_pairs = (cast_size - 1) * (cast_size - 2) // 2
    expected = [
        (copies + 1, copies, 1),
        (copies, copies, cast_size - 2),
        (copies, 0, actor_only_pairs),
    ]
    assert_same_rows(collect_tuples(pair_counts_df), expected)
    assert_same_rows(
        collect_tuples(people.compute_pagerank(titles, iterations=1).drop("person")),
        [(cast_size - 1, 1 / cast_size)] * cast_size,
    )
    similarity_counts_df = (
        discovery.find_similar_titles(titles)
        .filter("show_id != similar_show_id")
        .groupBy("similarity")
        .count()
    )
    assert_same_rows(
        collect_tuples(similarity_counts_df), [(1.0, 5 * copies), (2 / cast_size, 5)]
    )


def test_long_chain_forms_single_component(spark):
    edge_ids = random.Random(1).sample(range(2000), 2000)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        components_df = people.find_collaboration_components(
            make_titles_df(spark, [{"cast": f"p{i}, p{i + 1}"} for i in edge_ids])
        )
        assert collect_tuples(
            components_df.groupBy(*components_df.columns[1:]).count()
        ) == [("p0", 2001, 2000, 2001)]


def test_long_chain_distances_use_bounded_bfs_passes(spark, monkeypatch):
    calls, original_next_level = [], graph._next_level
    monkeypatch.setattr(
        graph,
        "_next_level",
        lambda *args: calls.append(1) or original_next_level(*args),
    )
    edge_ids = random.Random(2).sample(range(1000), 1000)
    titles = make_titles_df(
        spark, [{"cast": "p0"}] * 2 + [{"cast": f"p{i}, p{i + 1}"} for i in edge_ids]
    )
    distances_df = people.compute_collaboration_distance(titles).select(
        "person", "distance"
    )
    assert dict(collect_tuples(distances_df)) == {f"p{i}": i for i in range(1001)}
    assert len(calls) == graph.SINGLE_LEVELS


def test_long_lists_sharing_one_member_yield_no_frequent_pairs(spark):
    side = 300
    group_expr = f"explode(array(id div {side}, -1 - id % {side})) AS `group`"
    grid_df = spark.range(side * side).selectExpr(
        group_expr, "id AS member", "0 AS role"
    )
    cohorts = pairs.Cohorts(grid_df)
    assert cohorts.overlaps.count == side * side
    assert cohorts.pairs(2).isEmpty()
    sums_df = cohorts.sum_over_partners(
        spark.range(side * side).selectExpr("id AS member", "id AS value")
    )
    corner_sum = sum(range(side)) * (side + 1)
    expected_sum_expr = f"{corner_sum} + member div {side} * {side**2} + member % {side} * {side} - 2 * member"
    assert collect_tuples(
        sums_df.selectExpr("partners", f"value = {expected_sum_expr}").distinct()
    ) == [(2 * side - 2, True)]


def test_coproduction_pairs_for_list_spanning_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(pairs, "LONG_LIST", 3)
    names = list("hgfedcba")
    pairs_df = countries.coproduction_pairs(
        make_titles_df(spark, [{"country": ",".join(names), "release_year": 2000}])
    )
    assert_same_rows(
        collect_tuples(pairs_df),
        [(*pair, 1, 1.0, 2000, 2000) for pair in combinations(sorted(names), 2)],
    )


def test_finds_frequent_genre_sets_of_any_size(spark):
    rng = random.Random(4)
    baskets = [list("abcdefg")] * 2 + [rng.sample("abcdefghijkl", 3) for _ in range(30)]
    support = Counter(
        ",".join(itemset)
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(sorted(basket), size)
    )
    genre_lists = [*baskets, [f"rare{i}" for i in range(200)]]
    itemsets_df = discovery.find_frequent_genre_sets(
        make_titles_df(
            spark, [{"listed_in": ",".join(genres)} for genres in genre_lists]
        )
    )
    assert dict(collect_tuples(itemsets_df.select("genres", "titles"))) == {
        key: n for key, n in support.items() if n >= 2
    }


def get_suggested_and_exact_scores(titles):
    """Return the ranked suggestion scores and the exact top five Jaccard scores for each title.

    Also asserts that every suggestion has the correct position and score.
    """
    features_df = titles.dropna(subset="show_id").select(
        "show_id", list_entries("cast"), list_entries("listed_in")
    )
    tags, inverted_index = {}, defaultdict(set)
    for show_id, cast, genres in features_df.collect():
        tags[show_id] = {("cast", name) for name in cast} | {
            ("genre", name) for name in genres
        }
        for name in cast:
            inverted_index["cast", name].add(show_id)
    exact_scores = {
        show_id: {
            other_id: len(title_tags & tags[other_id])
            / len(title_tags | tags[other_id])
            for tag in title_tags
            for other_id in inverted_index[tag] - {show_id}
        }
        for show_id, title_tags in tags.items()
    }
    exact_top_k = {
        show_id: sorted(scores.values(), reverse=True)[:5]
        for show_id, scores in exact_scores.items()
        if scores
    }
    suggested = defaultdict(list)
    for show_id, other_id, position, score in sorted(
        discovery.find_similar_titles(titles).collect(), key=lambda row: row.position
    ):
        suggested[show_id].append(score)
        assert (position, score) == (
            len(suggested[show_id]),
            exact_scores[show_id].pop(other_id),
        )
    return suggested, exact_top_k


@pytest.mark.parametrize(
    ("rare_member_items", "long_item"),
    [(1, 500), (12, 500), (1000, 500), (12, 5), (1000, 0)],
)
def test_similar_titles_match_exact_top_k_for_each_search_strategy(
    spark, monkeypatch, rare_member_items, long_item
):
    monkeypatch.setattr(similarity, "MANY_COPIES", 8)
    monkeypatch.setattr(similarity, "LONG_ITEM", long_item)
    monkeypatch.setattr(kernels, "TAGS_PER_STEP", 50)
    monkeypatch.setattr(similarity, "RARE_MEMBER_ITEMS", rare_member_items)
    monkeypatch.setattr(similarity, "SEATS_PER_BUCKET", 100)
    rng = random.Random(6)
    names = ["Drama", *["star"] * 15, *[f"p{i}" for i in range(50)]]
    records = [
        {
            "cast": ",".join(rng.choices(names, k=rng.randint(0, 5))),
            "listed_in": ",".join(
                rng.sample(
                    ["Drama", "Kids", "War", "Sport", "Music"], rng.randint(0, 4)
                )
            ),
        }
        for _ in range(300)
    ]
    titles = make_titles_df(
        spark,
        [*records, *records[:9], *records[:3] * 9, {"show_id": None, "cast": "star"}],
    )
    suggested, exact_top_k = get_suggested_and_exact_scores(titles)
    assert suggested == exact_top_k


def test_finds_duplicate_titles_with_many_genres_and_one_shared_actor(spark):
    rng = random.Random(9)
    genre_lists = [",".join(rng.sample("abcdefghijklmnopqrst", 10)) for _ in range(500)]
    titles = make_titles_df(
        spark, [{"cast": "star", "listed_in": genres} for genres in genre_lists * 6]
    )
    assert collect_tuples(
        discovery.find_similar_titles(titles).groupBy("similarity").count()
    ) == [(1.0, 5 * 3000)]

    suggested, exact_top_k = get_suggested_and_exact_scores(
        make_titles_df(
            spark, [{"cast": "star", "listed_in": genres} for genres in genre_lists]
        )
    )
    assert sum(map(sum, suggested.values())) >= 0.98 * sum(
        map(sum, exact_top_k.values())
    )


def test_similarity_scores_stay_exact_with_banded_search_of_long_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "RARE_MEMBER_ITEMS", 20)
    rng = random.Random(8)
    frequent_actors = [f"star{i}" for i in range(14)]
    genres = list("abcdefghij")
    records = [
        {
            "cast": ",".join(
                [
                    *rng.sample(frequent_actors, rng.choice([1, 2, 3, 12])),
                    f"p{rng.randint(0, 60)}",
                ]
            ),
            "listed_in": ",".join(rng.sample(genres, rng.choice([0, 1, 2, 3, 9]))),
        }
        for _ in range(200)
    ]
    suggested, exact_top_k = get_suggested_and_exact_scores(
        make_titles_df(spark, records)
    )
    assert sum(map(sum, suggested.values())) >= 0.9 * sum(
        map(sum, exact_top_k.values())
    )


@pytest.mark.parametrize("rare_member_items", [8, similarity.RARE_MEMBER_ITEMS])
def test_similar_titles_on_medium_dataset(
    spark, medium_data, monkeypatch, rare_member_items
):
    monkeypatch.setattr(similarity, "RARE_MEMBER_ITEMS", rare_member_items)
    suggested, exact_top_k = get_suggested_and_exact_scores(
        inputs.numbered_titles(spark, medium_data)
    )
    assert sum(map(sum, suggested.values())) >= 0.98 * sum(
        map(sum, exact_top_k.values())
    )
