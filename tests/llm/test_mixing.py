import math
from collections import Counter

import pytest

from titlemill.llm.mixing import mix_sources

from ..helpers import make_df
from .corpus import assert_extra_columns_preserved, with_conflicting_columns

SOURCE_SIZES = {"huge": 2000, "middle": 300, None: 100}
TOKENS_PER_DOCUMENT = 3


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    zero_token_rows = [(None, None, "silent"), (-1, " ", "silent")]
    return make_corpus_df(
        spark,
        [(doc_id, " one\ttwo three", source) for doc_id, source in enumerate(sources)]
        + zero_token_rows,
    )


def test_weights_meet_target_entropy_and_schedule_matches_quotas(docs):
    mixture = mix_sources(docs, target_entropy=0.9, max_epochs=10)
    weights = {row.source: row for row in mixture.weights.collect()}
    normalizer = sum(size**mixture.exponent for size in SOURCE_SIZES.values())
    assert {source: row.weight for source, row in weights.items()} == pytest.approx(
        {
            source: size**mixture.exponent / normalizer
            for source, size in SOURCE_SIZES.items()
        }
    )
    assert -sum(
        row.weight * math.log(row.weight, 3) for row in weights.values()
    ) == pytest.approx(0.9, abs=1e-5)

    sampled_rows = mixture.schedule.collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, allocation in weights.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert TOKENS_PER_DOCUMENT * len(source_rows) == pytest.approx(
            allocation.quota, abs=3 * TOKENS_PER_DOCUMENT
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert set(sample_counts.values()) <= {
            math.floor(allocation.epochs),
            math.ceil(allocation.epochs),
        }
        assert sum(row.position < 0.25 for row in source_rows) == pytest.approx(
            len(source_rows) / 4, abs=4
        )
    assert_extra_columns_preserved(sampled_rows)


def test_max_epochs_caps_upsampling(docs, no_broadcasts):
    mixture = mix_sources(docs, target_entropy=1, max_epochs=2, budget=0.5)
    assert max(row.epochs for row in mixture.weights.collect()) == 2
    assert mixture.rows.columns == docs.columns
    sample_counts = Counter(row.doc_id for row in mixture.rows.collect())
    assert max(sample_counts.values()) == 2 and sample_counts.total() == pytest.approx(
        1200, abs=5
    )


def test_single_source_is_unchanged(spark):
    rows = [
        (*row, "only")
        for row in [
            (1, "a b"),
            (1, "a b"),
            (None, "word " * 200_000),
            (2, ""),
            (3, None),
        ]
    ]
    assert Counter(
        row[:3] for row in mix_sources(make_corpus_df(spark, rows)).rows.collect()
    ) == Counter(rows)


def test_handles_empty_table_and_rejects_infeasible_budget(spark):
    assert not mix_sources(make_corpus_df(spark, [])).schedule.collect()
    with pytest.raises(ValueError, match="budget"):
        mix_sources(make_corpus_df(spark, []), budget=3, max_epochs=2)
