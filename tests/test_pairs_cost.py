"""Check that pair counting scales by adding tasks while keeping the work per task bounded."""

from titlemill.catalog import people
from titlemill.operators import pairs

from .costs import stages_run
from .helpers import collect_tuples, make_titles_df


def test_pair_counting_bounds_shuffle_records_per_task(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 1000, raising=False)
    casts = [
        ",".join(f"p{cast_id}-{actor_id}" for actor_id in range(12))
        for cast_id in range(200)
    ]
    titles = make_titles_df(spark, [{"cast": cast} for cast in casts * 2])
    with stages_run(spark) as stages:
        pair_rows = collect_tuples(people.find_frequent_collaborators(titles))
    assert len(pair_rows) == 200 * 66 and {row[2:] for row in pair_rows} == {(2, 0)}
    assert (
        max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages) <= 1000
    )
