import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from titlemill.llm.license_texts import PHRASES, TEMPLATES
from titlemill.llm.licenses import scan_licenses
from titlemill.llm.suffix_automaton import SuffixAutomaton

from .corpus import (
    alphanumeric_words,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)

MIT_LICENSE_TEXT = max((text for label, text in TEMPLATES if label == "mit"), key=len)


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_match_brute_force(patterns, text):
    automaton = SuffixAutomaton(pattern.encode() for pattern in patterns)
    expected_lengths = [
        max(
            (
                size
                for size in range(end + 1)
                if any(text[end - size : end] in pattern for pattern in patterns)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected_lengths


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    parts = [
        "cc",
        "BY",
        "cc-by",
        "General",
        "public",
        "public\tLicense",
        "the GNU",
        "all rights",
        "reserved.",
        "é",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        "all rights",
        "reserved",
        "",
        None,
        None,
        random_text(0, 400_000) + " CC BY",
    ]
    rows = scan_licenses(
        make_documents_df(spark, [(None, text) for text in texts])
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = alphanumeric_words(row.text)
        phrase_tokens = [
            (label, alphanumeric_words(phrase)) for label, phrase in PHRASES
        ]
        expected = [
            (label, i)
            for i in range(len(words))
            for label, tokens in phrase_tokens
            if words[i : i + len(tokens)] == tokens
        ]
        assert (row.n_words, row.phrases) == (len(words), expected)
        assert {label for label, _ in expected} <= set(
            row.labels
        ) and 0 <= row.score <= 1
    assert_extra_columns_preserved(rows, replaced=["Score"])


def test_match_chaining_tolerates_edits_but_not_large_gaps_or_reordering(spark):
    words = MIT_LICENSE_TEXT.split()
    head = " ".join(words[:24])
    tail = " ".join(words[24:])
    texts = {
        1: "one two\n# "
        + MIT_LICENSE_TEXT.upper()
        .replace("ANY PERSON", "SOME LUCKY READER")
        .replace(", ", ",\n# "),
        2: f"{head} {random_text(1, 200)} {tail}",
        3: f"{tail} {head}",
        4: f"{MIT_LICENSE_TEXT} {MIT_LICENSE_TEXT}",
        5: "Licensed under CC BY-NC 4.0.",
        6: random_text(2, 50),
    }
    rows = {
        row.doc_id: row
        for row in scan_licenses(make_documents_df(spark, texts.items())).collect()
    }
    num_words = len(alphanumeric_words(MIT_LICENSE_TEXT))
    assert rows[1].notices == [("mit", 2, num_words + 3, (num_words - 2) / num_words)]
    assert rows[2].labels == rows[3].labels == [] and 0.4 < rows[2].score < 0.6
    assert rows[4].notices == [
        ("mit", 0, num_words, 1.0),
        ("mit", num_words, 2 * num_words, 1.0),
    ]
    assert rows[5].labels == ["cc-by", "cc-by-nc"]
    assert (rows[6].labels, rows[6].score) == ([], 0.0)


def test_handles_empty_table_and_rejects_short_template(spark):
    assert not scan_licenses(make_documents_df(spark, [])).collect()
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_documents_df(spark, []), templates=[("short", "two words")])
