import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from titlemill.llm.near_dedup import NearDuplicates
from titlemill.llm.shingles import MinHash

from ..helpers import assert_same_rows, collect_tuples
from .corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(docs, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_edge_case_corpus():
    """Build groups near the similarity threshold, where an LSH bucket's first document often has no match."""
    rng = random.Random(5)
    texts = [numbered_words("on", 0, 24), numbered_words("on", 0, 21)]
    texts += [numbered_words("under", 0, 104), numbered_words("under", 0, 88)]
    texts += [numbered_words("chain", 6 * step, 6 * step + 100) for step in range(6)]
    for _ in range(150):
        words = numbered_words("w", 0, 90).split()
        for position in rng.sample(range(5, 85, 10), 2):
            words[position] = f"edit{rng.randrange(3)}"
        texts.append(" ".join([*words, f"own{rng.randrange(100)}"]))
    texts += [
        f"{random_text('footer', 40)} {random_text(seed, 25)}" for seed in range(40)
    ]
    texts += [random_text("copy", 30)] * 100 + [
        random_text("long", 20_000),
        random_text("long", 19_000),
    ]
    texts += [
        "a B",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "a b",
        "x " * 5,
        "x " * 50,
        "",
        " \n",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_minhash_signatures_approximate_jaccard_similarity():
    batch = pa.record_batch(
        {"text": [numbered_words("w", 0, 304), numbered_words("w", 100, 404)]}
    )
    sig_a, sig_b = next(MinHash(bands=500).sketch([batch], ["signature"]))[
        "signature"
    ].to_pylist()
    assert sum(a == b for a, b in zip(sig_a, sig_b, strict=True)) / len(
        sig_a
    ) == pytest.approx(0.5, abs=0.04)


def test_components_match_brute_force_when_buckets_span_many_tiles(spark):
    docs = make_edge_case_corpus()
    components_df = NearDuplicates(
        make_documents_df(spark, docs), MinHash(threshold=0.85), tile_shingles=2**14
    ).components()
    assert_same_rows(collect_tuples(components_df), brute_force_near_dedup(docs, 85))


def test_keeps_one_row_per_duplicate_group(spark, no_broadcasts):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected = [
        (1, text),
        (1, other_text),
        (None, text),
        (None, text),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (3, f"{text} more"),
            (1, text),
            (2, text),
            (2, text),
            (7, other_text),
            *expected,
        ],
    )
    result = NearDuplicates(docs_df).deduplicated()
    assert result.columns == docs_df.columns
    result = result.collect()
    assert_same_rows([row[:2] for row in result], expected)
    assert_extra_columns_preserved(result)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert not NearDuplicates(make_documents_df(spark, [])).components().collect()
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)
