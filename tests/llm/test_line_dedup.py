"""Tests for patience diff and the removal of duplicate blocks of lines."""

import random
from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, line_dedup
from tillhouse.llm.line_dedup import delete_shared_blocks
from tillhouse.llm.patience import (
    IndexedSequence,
    align,
    find_common_blocks,
    find_covering_blocks,
)


def lines(names: str) -> str:
    """Build a text with a long line for each uppercase letter and a short line for each lowercase letter."""
    return "\n".join(
        random_text(name, 12) if name.isupper() else name * 16 for name in names
    )


def collect_deduplicated_texts(docs, **options):
    return {
        row.doc_id: row.text for row in delete_shared_blocks(docs, **options).collect()
    }


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_pairs_equal_items_in_order_with_no_matches_in_gaps(left, right):
    matches = align(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    for (a, b), (next_a, next_b) in pairwise(
        [(-1, -1), *matches, (len(left), len(right))]
    ):
        assert (
            a < next_a
            and b < next_b
            and not set(left[a + 1 : next_a]) & set(right[b + 1 : next_b])
        )


def test_alignment_prefers_unique_anchors_over_longer_matches():
    assert align("1U---2", "3---U4") == [(1, 4)]
    assert find_common_blocks(IndexedSequence("abXcd"), IndexedSequence("abcd")) == [
        (0, 0, 2),
        (3, 2, 2),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abcdeVW", max_size=20), st.text("abcdeXY", max_size=20))
def test_common_blocks_are_maximal_runs_of_full_alignment(left, right):
    blocks = find_common_blocks(IndexedSequence(left), IndexedSequence(right))
    assert [(a + n, b + n) for a, b, size in blocks for n in range(size)] == align(
        left, right
    )
    assert all(
        (a + size, b + size) != next_block[:2]
        for (a, b, size), next_block in pairwise(blocks)
    )


def test_alignment_scales_to_long_low_cardinality_sequences():
    left, right = (random.Random(seed).choices("abc", k=100_000) for seed in range(2))
    assert len(align(left, right)) > 40_000


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abcV", max_size=20), st.text("abcX", max_size=20), st.integers(1, 4))
def test_covering_blocks_cover_exactly_the_qualifying_common_runs(
    left, right, min_size
):
    blocks = find_covering_blocks(
        IndexedSequence(left),
        IndexedSequence(right),
        lambda block: block.size >= min_size,
    )
    assert all(left[a : a + size] == right[b : b + size] for a, b, size in blocks)
    starts = [
        a for a in range(len(left) - min_size + 1) if left[a : a + min_size] in right
    ]
    assert {a + n for a, _, size in blocks for n in range(size)} == {
        a + n for a in starts for n in range(min_size)
    }


def test_covering_blocks_scale_to_reversed_and_repeated_sequences():
    for left, right in [
        (range(50_000), range(50_000)[::-1]),
        ("a" * 50_000, "a" * 25_000),
        ("a" * 50_000, "a"),
    ]:
        blocks = find_covering_blocks(
            IndexedSequence(left), IndexedSequence(right), lambda block: True
        )
        assert sum(block.size for block in blocks) == 50_000


def test_removes_blocks_only_from_later_document(spark, many_partitions):
    before = {1: "ABcD", 2: "XBcDY", 3: "ABcD", 4: "PcQ", 5: "DZAB", 6: "RR", 7: "RSR"}
    after = {1: "ABcD", 2: "XY", 3: "", 4: "PcQ", 5: "Z", 6: "RR", 7: "S"}
    docs = documents(
        spark, [(doc_id, lines(names)) for doc_id, names in before.items()]
    )
    assert collect_deduplicated_texts(docs) == {
        doc_id: lines(names) for doc_id, names in after.items()
    }


def test_matches_rare_short_lines_to_document_containing_whole_block(spark):
    docs = documents(spark, list(enumerate(map(lines, ["Aa", "bB", "CabD", "EabF"]))))
    assert collect_deduplicated_texts(docs)[3] == lines("EF")


def test_removes_shared_passage_from_all_but_first_document(spark, many_partitions):
    docs = documents(
        spark,
        [
            (n, f"{random_text(n, 12)}\n  {lines('F')}\r\n{lines('G')}")
            for n in range(200)
        ],
    )
    deduplicated = collect_deduplicated_texts(docs, rare_documents=5)
    assert lines("G") in deduplicated.pop(0) and deduplicated == {
        n: random_text(n, 12) for n in range(1, 200)
    }


def test_removes_common_passages_repeated_in_reverse_order(spark, many_partitions):
    rows = [
        (0, lines("AB")),
        *(
            (n, f"{lines('B')}\n{random_text(n, 12)}\n{lines('A')}")
            for n in range(1, 120)
        ),
    ]
    assert collect_deduplicated_texts(documents(spark, rows)) == {0: lines("AB")} | {
        n: random_text(n, 12) for n in range(1, 120)
    }


def test_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        f"line {n}".ljust(rng.choice([8, 16, 16, 40]), ".") for n in range(300)
    ]
    texts = [
        [
            line
            for a in rng.choices(range(300), k=rng.randint(1, 3))
            for line in line_pool[a : a + rng.randint(1, 3)]
        ]
        for _ in range(250)
    ]
    doc_frequencies = Counter(line for text in texts for line in set(text))
    seen = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        runs = {
            range(a, b): tuple(text[a:b])
            for b in range(len(text) + 1)
            for a in range(b)
        }
        removed_indices = set()
        for indices, run in runs.items():
            if run in seen and (
                len("".join(run)) >= 30
                or len(run) == len(text)
                or max(map(doc_frequencies.get, run)) >= 5
            ):
                removed_indices.update(indices)
        expected[doc_id] = "\n".join(
            line for index, line in enumerate(text) if index not in removed_indices
        )
        seen.update(runs.values())
    docs = documents(spark, list(enumerate(map("\n".join, texts))))
    assert (
        collect_deduplicated_texts(docs)
        == collect_deduplicated_texts(docs, rare_documents=2)
        == expected
    )


def test_removes_short_boilerplate_but_keeps_coincidental_matches(
    spark, many_partitions
):
    endings = ["Share this."] * 120 + ["Read more."] * 5 + ["Yes."] * 4
    texts = {n: f"{random_text(n, 12)}\n{ending}" for n, ending in enumerate(endings)}
    docs = documents(spark, list(texts.items()))
    assert collect_deduplicated_texts(docs) == texts | {
        n: random_text(n, 12) for n in range(1, 125) if n != 120
    }
    assert collect_deduplicated_texts(docs, boilerplate_documents=2) == texts | {
        n: random_text(n, 12) for n in texts.keys() - {0, 120, 125}
    }


def test_removes_short_exact_duplicate_despite_intervening_partial_matches(spark):
    texts = [
        "Hi\none",
        "Bye\ntwo",
        "Hi\nBye",
        "Hi\nthree",
        "Bye\nfour",
        "Hi\nBye",
        "Thanks.",
        "Thanks.",
    ]
    assert collect_deduplicated_texts(documents(spark, list(enumerate(texts)))) == dict(
        enumerate(texts)
    ) | {5: "", 7: ""}


def test_blank_lines_do_not_split_blocks_or_affect_alignment(spark):
    a, b, c, x, y = map(lines, "AbcXY")
    texts = [
        f"{x}\n\n{a}",
        f"{a}\n\n{y}",
        f"\n{b}\n{c}\n",
        f"one\n\n\n{b}\n \n{c}\ntwo",
        f"\n{b}\n{c}\n",
    ]
    deduplicated = collect_deduplicated_texts(documents(spark, list(enumerate(texts))))
    assert deduplicated == {
        0: texts[0],
        1: f"\n{y}",
        2: texts[2],
        3: "one\n\ntwo",
        4: "",
    }


def test_long_document_is_not_replicated_per_candidate_pair(
    spark, many_partitions, monkeypatch
):
    # One long document quotes 3,000 earlier notes, and 9,000 later notes quote its preface.
    notes = [random_text(n, 16) for n in range(3000)]
    preface = lines("P")
    later_notes = {n: f"note {n}" for n in range(3001, 12_001)}
    rows = [*enumerate(notes), (3000, "\n\n".join([preface, *notes]))]
    rows += [(n, f"{note}\n{preface}") for n, note in later_notes.items()]
    hashes_per_lane = []
    original_map_slices = line_dedup.map_slices

    def record_hash_counts(df, *args, **kwargs):
        hashes_per_lane.extend(
            row[1]
            for row in df.selectExpr("lane", "size(hashes) AS n")
            .groupBy("lane")
            .sum("n")
            .collect()
        )
        return original_map_slices(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "map_slices", record_hash_counts)
    deduplicated = {
        doc_id: text.strip()
        for doc_id, text in collect_deduplicated_texts(documents(spark, rows)).items()
    }
    assert deduplicated == dict(enumerate([*notes, preface])) | later_notes
    assert len(hashes_per_lane) == 4 and max(hashes_per_lane) < 12_000


def test_handles_edge_case_rows(spark):
    long_doc_lines = [random_text(n, 8) for n in range(20_000)]
    rows = [
        *make_edge_case_rows(),
        (1, "\n".join(long_doc_lines)),
        (2, "\n".join(["new", *long_doc_lines[5:], "end"])),
        (None, long_doc_lines[0] * 2),
    ]
    result = delete_shared_blocks(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert preserves_conflicting_columns(result)
    expected = [(2, "new\nend") if row[0] == 2 else row for row in rows]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    counts = {
        (row.n_lines, row.n_lines_removed) for row in result if row.doc_id in (2, 9000)
    }
    assert counts == {(19_997, 19_995), (0, 0)}


def test_job_removes_nearly_all_long_duplicate_lines_and_keeps_unseen_lines(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    output_counts = {
        row.doc_id: Counter(row.text.split("\n"))
        for row in jobs.deduplicated_lines(spark, data_dir).collect()
    }
    seen, n_duplicates, n_missed = set(), 0, 0
    for doc in jobs.read_corpus_table(spark, data_dir).orderBy("doc_id").collect():
        input_counts = Counter(doc.text.split("\n"))
        assert set(input_counts - output_counts[doc.doc_id]) <= seen
        duplicates = [line for line in input_counts if line in seen and len(line) >= 30]
        n_duplicates = n_duplicates + len(duplicates)
        n_missed = n_missed + sum(
            output_counts[doc.doc_id][line] == input_counts[line] for line in duplicates
        )
        seen |= set(input_counts)
    assert n_duplicates > 500 and n_missed <= 0.01 * n_duplicates


def test_job_keeps_each_long_or_frequent_line_in_exactly_one_document(spark, samples):
    def count_documents_per_line(docs):
        line_sets = (
            {line.strip(" \t\r") for line in doc.text.split("\n")}
            for doc in docs.collect()
        )
        return Counter(line for line_set in line_sets for line in line_set if line)

    data_dir = str(samples / "sf0.01")
    before = count_documents_per_line(jobs.read_corpus_table(spark, data_dir))
    after = count_documents_per_line(jobs.deduplicated_lines(spark, data_dir))
    eligible_lines = [
        line for line, count in before.items() if count >= 5 or len(line.encode()) >= 30
    ]
    assert any(len(line.encode()) < 30 for line in eligible_lines)
    assert {after[line] for line in eligible_lines} == {
        1
    } and after.keys() == before.keys()
