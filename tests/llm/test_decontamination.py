import pytest

from titlemill.llm.decontamination import Contamination

from ..helpers import make_df
from .corpus import (
    alphanumeric_words,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    to_consecutive_spans,
)

# Synthetic benchmark items.
QUESTION = random_text("question", 25)
OTHER = random_text("other", 12)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (20, OTHER),
    (6, OTHER),
    (3, "Two Words"),
]
BENCHMARK_ITEMS += [(4, ""), (5, None), (None, "nameless")]

DOCUMENTS = [
    (1, f"{random_text(1, 250)} {QUESTION} {random_text(2, 30_000)} {OTHER}"),
    (2, QUESTION.replace(" ", ",\n").replace("ka", "KA")),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "  Just two-words, here: two words!"),
    (5, OTHER.replace("é", "É").replace("ñ", "Ñ")),
    (6, "nameless"),
    (6, "nameless"),
    (6, "clean"),
    (None, OTHER),
    (None, "?!"),
    (7, ""),
    (8, None),
]


def brute_force_contamination(text):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = alphanumeric_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        to_consecutive_spans(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


def make_contamination(spark, docs=DOCUMENTS, items=BENCHMARK_ITEMS):
    return Contamination(
        make_documents_df(spark, docs),
        make_df(spark, items, "item_id long, text string"),
    )


@pytest.mark.parametrize("plan", ["few_partitions", "no_broadcasts"])
def test_report_matches_brute_force(spark, request, plan):
    request.getfixturevalue(plan)
    rows = make_contamination(spark).report().collect()
    assert len(rows) == len(DOCUMENTS)
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.hit_spans,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text)
    assert_extra_columns_preserved(rows)


def test_removes_contaminated_documents_or_spans(spark):
    contamination = make_contamination(spark)
    clean_docs = [row for row in DOCUMENTS if not brute_force_contamination(row[1])[-1]]
    assert sorted(
        (row[:2] for row in contamination.without_documents().collect()), key=repr
    ) == sorted(clean_docs, key=repr)
    cleaned_texts = {
        row.doc_id: row.text for row in contamination.without_spans().collect()
    }
    assert [cleaned_texts[doc_id] for doc_id in (2, 4, 7, 8)] == [
        "",
        "  Just here: ",
        "",
        None,
    ]
    assert cleaned_texts[1] == f"{random_text(1, 250)} {random_text(2, 30_000)} "


def test_empty_tables(spark):
    assert not make_contamination(spark, docs=[]).report().collect()
    assert make_contamination(spark, items=[]).without_documents().count() == len(
        DOCUMENTS
    )
