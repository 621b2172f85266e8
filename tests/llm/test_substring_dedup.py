import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from titlemill.llm import arrays, bwt, interleave
from titlemill.llm.substring_dedup import remove_repeated_strings

from .corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    to_consecutive_spans,
)


def brute_force_substring_dedup(docs, min_bytes):
    """Return the expected (n_bytes, n_removed, removed_spans, kept_bytes) for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs)):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed.update(
                    range(
                        (
                            start + min_bytes - 1
                            if start + min_bytes - 2 in removed
                            else start
                        ),
                        start + min_bytes,
                    )
                )
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        results[doc_id] = (
            len(data),
            len(removed),
            to_consecutive_spans(removed),
            kept_bytes,
        )
    return results


def dedup_results_by_id(rows):
    return {
        row.doc_id: (row.n_bytes, row.n_removed, row.removed_spans, row.kept_bytes)
        for row in rows
    }


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_bwt_sorts_suffixes_and_round_trips(passages):
    offsets = arrays.sizes_to_offsets([len(passage) for passage in passages])
    index = bwt.BwtIndex(
        bwt.transform(
            np.frombuffer(b"".join(passages), dtype=np.uint8), offsets, prefix=9
        )[0]
    )
    suffixes = [
        (passages[passage_id][len(passages[passage_id]) - length :], passage_id)
        for passage_id, length in zip(*index.places())
    ]
    assert suffixes == sorted(
        (text[i:], passage_id)
        for passage_id, text in enumerate(passages)
        for i in range(len(text) + 1)
    )
    shifted_suffixes = [
        suffixes[row] for row in index.ahead(np.arange(len(suffixes)), 5)
    ]
    assert shifted_suffixes == [
        (suffix[5:], passage_id) for suffix, passage_id in suffixes
    ]
    words = [
        int(word).to_bytes(8) if is_complete else None
        for word, is_complete in zip(*index.leading_words())
    ]
    assert words == [suffix[:8] if len(suffix) >= 8 else None for suffix, _ in suffixes]


def test_cross_shard_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    source = random_text("source", 1500)
    ascii_text = random_text("ascii", 200).encode("ascii", "ignore").decode()
    texts = [
        source,
        source,
        random_text("long", 30_000),
        f"{random_text('long', 900)} and on",
        "a" * 3000,
        "\x00b" * 200,
        "é" * 50,
    ]
    texts += [
        f"<{ascii_text[:100]}>",
        f"[{ascii_text[:100]}]",
        f"<{ascii_text[200:299]}>",
        f"[{ascii_text[200:299]}]",
    ]
    texts += [
        f"{ascii_text[400:520]}é",
        f"{ascii_text[400:520]}ñ",
        "short",
        "short",
        "",
        None,
    ]
    for seed in range(60):
        start = rng.randrange(2000)
        texts.append(
            f"{random_text(seed, 30)}{source[start : start + rng.randint(60, 400)]}{random_text(-seed, 9)}"
        )
    rng.shuffle(texts)
    docs = [
        *enumerate(texts),
        (900, ascii_text[600:660]),
        (901, ascii_text[660:720]),
        (902, ascii_text[600:720]),
    ]
    docs += docs[:20]
    rows = remove_repeated_strings(
        make_documents_df(spark, [*docs, (None, source)]), shard_bytes=1500
    ).collect()
    assert len(rows) == len(docs) + 1
    assert dedup_results_by_id(rows) == brute_force_substring_dedup(docs, 100) | {
        None: (len(source.encode()), 0, [], source.encode())
    }
    assert all(
        row.text in (None, row.kept_bytes.decode(errors="replace")) for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_deduplicates_short_substrings_of_binary_alphabet_without_broadcasts(
    spark, no_broadcasts
):
    rng = random.Random(4)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(40)
    ]
    rows = remove_repeated_strings(
        make_documents_df(spark, docs), min_bytes=13, shard_bytes=100
    ).collect()
    assert dedup_results_by_id(rows) == brute_force_substring_dedup(docs, 13)


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert not remove_repeated_strings(make_documents_df(spark, [])).collect()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_strings(make_documents_df(spark, []), min_bytes=3)


def test_duplicates_resolved_within_shard_are_excluded_from_merge(spark, monkeypatch):
    merge_sizes = []
    original_merge = interleave.repeated_spans
    monkeypatch.setattr(
        interleave,
        "repeated_spans",
        lambda *args: merge_sizes.append(args[1]) or original_merge(*args),
    )
    docs = [
        (doc_id, f"<{doc_id}>{random_text(doc_id // 3, 300)}<{doc_id}>")
        for doc_id in range(18)
    ]
    assert dedup_results_by_id(
        remove_repeated_strings(make_documents_df(spark, docs)).collect()
    ) == brute_force_substring_dedup(docs, 100)
    assert merge_sizes == [0]


def test_cross_shard_dedup_of_near_duplicates_matches_brute_force(spark):
    rng = random.Random(6)
    source_words = random_text("edited", 400).split(" ")
    docs = [
        (
            doc_id,
            " ".join("x" if rng.random() < 0.04 else word for word in source_words),
        )
        for doc_id in range(25)
    ]
    rows = remove_repeated_strings(
        make_documents_df(spark, docs), shard_bytes=9000
    ).collect()
    assert dedup_results_by_id(rows) == brute_force_substring_dedup(docs, 100)
