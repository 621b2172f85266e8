import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from titlemill.llm.line_dedup import patience_matches, remove_aligned_blocks

from .corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    to_consecutive_spans,
)

LINES_BY_NAME = {name: random_text(name, 20) for name in "ABCDEFGHXYZ"}


def text(line_names: str) -> str:
    """Build one line per character: keys of ``LINES_BY_NAME`` expand to long lines, and others are used as is."""
    return "\n".join(LINES_BY_NAME.get(name, name) for name in line_names)


def brute_force_line_dedup(docs: list[tuple[int, str]]) -> list[tuple]:
    """Return (id, remaining text, removed spans, source ids) for each document by fully aligning all pairs."""
    split_docs = [
        (doc_id, [line.strip() for line in body.split("\n")])
        for doc_id, body in sorted(docs)
    ]
    results = []
    for (doc_id, lines), (_, body) in zip(split_docs, sorted(docs), strict=True):
        source_by_line = {}
        for earlier_id, earlier_lines in split_docs:
            matches = (
                patience_matches(earlier_lines, lines) if earlier_id < doc_id else []
            )
            for _, run in groupby(
                enumerate(matches),
                lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
            ):
                block = [line_no for _, (_, line_no) in run]
                if sum(len(lines[line_no].encode()) for line_no in block) >= 64:
                    source_by_line = dict.fromkeys(block, earlier_id) | source_by_line
        remaining_text = "\n".join(
            line
            for line_no, line in enumerate(body.split("\n"))
            if line_no not in source_by_line
        )
        results.append(
            (
                doc_id,
                remaining_text,
                to_consecutive_spans(source_by_line),
                sorted(set(source_by_line.values())),
            )
        )
    return sorted(results)


def run_line_dedup(spark, docs: list[tuple[int, str]]) -> list[tuple]:
    rows = remove_aligned_blocks(make_documents_df(spark, docs)).collect()
    return sorted(
        (row.doc_id, row.text, list(map(tuple, row.removed_spans)), row.aligned_with)
        for row in rows
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_is_maximal_common_subsequence(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    bounds = [(-1, -1), *matches, (len(a), len(b))]
    for (i, j), (k, m) in zip(bounds, bounds[1:]):
        assert i < k and j < m and not set(a[i + 1 : k]) & set(b[j + 1 : m])


def test_alignment_prefers_unique_lines_as_anchors():
    assert patience_matches("x}}}Uy", "zU}}}w") == [(4, 1)]


def test_removes_aligned_blocks_from_later_document(spark):
    long_text = "\n".join(
        f"line {line_no} of a very long text" for line_no in range(20_000)
    )
    cases = [
        (1, text("AB}CD"), text("AB}CD")),
        (2, text("XAB}CY"), text("XY")),
        (3, text("DZ") + "\n  " + text("AB}") + " \r", text("DZ")),
        (4, text("E}F"), text("E}F")),
        (5, text("EGX"), text("G")),
        (5, text("EGX"), text("G")),
        (5, text("G"), text("G")),
        (6, text("HH"), text("HH")),
        (7, long_text, long_text),
        (8, f"new\n{long_text}", "new"),
        (9, "", ""),
        (10, None, None),
        (None, text("AB"), text("AB")),
    ]
    rows = remove_aligned_blocks(
        make_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted((row[:2] for row in rows), key=repr) == sorted(
        ((case[0], case[2]) for case in cases), key=repr
    )
    stats = {
        row.doc_id: (row.n_lines, row.n_removed, row.removed_spans, row.aligned_with)
        for row in rows
    }
    assert stats[2] == (6, 4, [(1, 5)], [1])
    assert stats[9] == stats[10] == (0, 0, [], [])
    assert_extra_columns_preserved(rows)


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    line_a, line_b = "a" * 53, "b" * 31
    docs = [
        (1, line_a),
        (2, line_b),
        (3, f"{line_a}\n{line_b}"),
        (4, f"own\n{line_a}\n{line_b}"),
    ]
    assert run_line_dedup(spark, docs) == [
        *((*row, [], []) for row in docs[:3]),
        (4, "own", [(1, 3)], [3]),
    ]


def test_removes_block_that_fully_aligns_only_with_last_candidate(spark):
    reordered_docs = [
        (doc_id, f"{text('BA')}\n{doc_id}\n{doc_id + 1}") for doc_id in range(70)
    ]
    actual = run_line_dedup(
        spark, [*reordered_docs, (70, text("xAB")), (71, text("yAB"))]
    )
    assert actual[-1] == (71, "y", [(1, 3)], [0, 70])


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    pool = [
        "",
        " ",
        "}",
        "a" * 20,
        "b" * 31,
        "c" * 32,
        "d" * 33,
        "é" * 30,
        "e" * 63,
        "f" * 64,
        LINES_BY_NAME["A"],
        LINES_BY_NAME["B"],
    ]
    bodies = [
        "\n".join(rng.choices([*pool, *[f"own {n}"] * 2], k=rng.randint(1, 12)))
        for n in range(300)
    ]
    docs = [(rng.randrange(400), body) for body in bodies + bodies[:50]]
    assert run_line_dedup(spark, docs) == brute_force_line_dedup(docs)


def test_keeps_only_first_occurrence_of_frequent_block(spark, no_broadcasts):
    docs_df = make_documents_df(
        spark, [(doc_id, f"own {doc_id}\n{text('AB')}") for doc_id in range(200)]
    )
    text_by_id = dict(remove_aligned_blocks(docs_df).select("doc_id", "text").collect())
    assert text_by_id == {0: f"own 0\n{text('AB')}"} | {
        doc_id: f"own {doc_id}" for doc_id in range(1, 200)
    }


def test_empties_exact_duplicates_regardless_of_group_size(spark):
    boilerplate = "b" * 53
    docs = [(0, boilerplate)]
    expected = [(0, boilerplate, [], [])]
    for first_id, group_size in ((100, 16), (200, 17), (300, 200)):
        body = f"{boilerplate}\n{first_id:030}"
        docs += [(first_id + i, body) for i in range(group_size)]
        expected += [
            (first_id, body, [], []),
            *((first_id + i, "", [(0, 2)], [first_id]) for i in range(1, group_size)),
        ]
    assert run_line_dedup(spark, docs) == expected


def test_concatenated_document_is_not_replicated_per_source(spark):
    sources = [
        "\n".join(f"line {line_no} of the text numbered {i}" for line_no in range(10))
        for i in range(3000)
    ]
    docs_df = make_documents_df(
        spark,
        [*zip(range(0, 6000, 2), sources, strict=True), (3001, "\n".join(sources))],
    )
    removed_counts = dict(
        remove_aligned_blocks(docs_df).select("doc_id", "n_removed").collect()
    )
    assert removed_counts == {
        doc_id: 10 * (doc_id > 3001) for doc_id in range(0, 6000, 2)
    } | {3001: 15_010}


def test_empty_table(spark):
    assert not remove_aligned_blocks(make_documents_df(spark, [])).collect()
