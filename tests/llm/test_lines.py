"""Tests for line deduplication and its edit distance join, using brute-force Levenshtein distance as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.cells import CellBatch, map_cells
from shelfcast.llm.kernels.arrays import Ragged
from shelfcast.llm.kernels.edits import (
    EditThreshold,
    passes_segment_filter,
    may_match_in_group,
    segment_keys,
    build_sketches,
    within_threshold,
)
from shelfcast.llm.kernels.texts import character_bytes, code_points
from shelfcast.llm.lines import _find_batch_duplicates, drop_repeated_lines
from tests.llm.support import (
    make_documents_df,
    edit_distance,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def add_typos(line, count, rng):
    for _ in range(count):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_fuzzy_match(left, right, threshold=EditThreshold()):
    max_edits = min(len(left), len(right)) // threshold.chars_per_edit
    max_edits = (
        max_edits
        if threshold.max_edits is None
        else min(max_edits, threshold.max_edits)
    )
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def assert_exact_join(texts, threshold):
    texts = sorted(sorted(texts), key=len)
    lines = code_points(pa.array(texts))
    pairs = list(combinations(range(len(texts)), 2))
    expected = [
        is_fuzzy_match(texts[shorter], texts[longer], threshold)
        for shorter, longer in pairs
    ]
    shorter, longer = np.array(pairs, int).reshape(-1, 2).T
    assert within_threshold(lines, longer, shorter, threshold).tolist() == expected
    keys, is_index_key = segment_keys(lines, threshold)
    probe_keys = keys.to_lists().to_pylist()
    index_keys = keys.where(is_index_key).to_lists().to_pylist()
    assert all(
        set(index_keys[i]) & set(probe_keys[j])
        for (i, j), is_match in zip(pairs, expected)
        if is_match
    )
    matches = np.column_stack([shorter, longer])[np.array(expected, bool)]
    sketches = build_sketches(lines).take(matches.ravel())
    lengths = Ragged.of_matrix(lines.sizes[matches])
    assert may_match_in_group(sketches, lengths, threshold).all()
    assert passes_segment_filter(
        lines, matches.ravel(), matches[:, ::-1].ravel(), threshold
    ).all()


@pytest.mark.parametrize(
    "threshold",
    [EditThreshold(3), EditThreshold(1, 2), EditThreshold(5, 5), EditThreshold(0)],
)
def test_segment_filter_has_no_false_negatives_and_verification_is_exact(threshold):
    rng = random.Random(0)
    for length in range(1, 72):
        original = "".join(rng.choices("ab😀", k=length))
        texts = {
            add_typos(original, rng.randint(0, threshold.max_edits + 1), rng)
            for _ in range(7)
        }
        assert_exact_join(texts, threshold)


@pytest.mark.parametrize(
    "width, lengths",
    [(16, range(15, 300, 16)), (2, range(1, 60)), (5, range(1, 130, 3))],
)
def test_join_is_exact_when_edit_threshold_scales_with_length(width, lengths):
    rng = random.Random(0)
    for length in lengths:
        original = "".join(rng.choices("abcdefg😀", k=length))
        texts = {
            add_typos(original, rng.randint(0, 3 * length // (2 * width) + 1), rng)
            for _ in range(4)
        }
        assert_exact_join({original, *texts}, EditThreshold(chars_per_edit=width))


@pytest.mark.parametrize("replacement", ["", "#", "{}#"])
def test_finds_match_when_max_edits_leave_one_segment_intact(replacement):
    threshold = EditThreshold()
    for length in range(320, 1500, 37):
        original, n_edits = random_text(400, length)[:length], (
            length // 16 if replacement else length // 17
        )
        for intact_segment in (0, n_edits // 2, n_edits):
            edit_positions = {
                15 * segment + 7
                for segment in range(n_edits + 1)
                if segment != intact_segment
            }
            variant = "".join(
                replacement.format(char) if pos in edit_positions else char
                for pos, char in enumerate(original)
            )
            lines = code_points(pa.array(sorted([original, variant], key=len)))
            keys, is_index_key = segment_keys(lines, threshold)
            assert set(keys.where(is_index_key).take([0]).values) & set(
                keys.take([1]).values
            )
            assert within_threshold(
                lines, np.array([1]), np.array([0]), threshold
            ).all()
            assert may_match_in_group(
                build_sketches(lines), Ragged.of_matrix(lines.sizes[None]), threshold
            ).all()


def test_long_lines_allow_one_edit_per_16_characters(spark, monkeypatch):
    # The lines and edits are synthetic.
    monkeypatch.setattr("shelfcast.llm.lines.MIN_WAVE_CHARS", 1, raising=False)
    words = random_text(80, "paragraph").split()
    texts = [
        " ".join(words),
        " ".join("other" if i in (9, 40, 70) else word for i, word in enumerate(words)),
    ]
    for length in (64, 111, 495, 5000):
        line = random_text(1000, length)[:length]
        max_edits = length // 16
        texts += [
            line,
            "#" * max_edits + line,
            "%" * (max_edits + 1) + line[max_edits + 1 :],
        ]
    result_df = drop_repeated_lines(make_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.n_near for row in result_df.collect()] == [0, 1, *[0, 1, 0] * 4]


def test_drops_lines_matching_any_earlier_line(spark, as_if_huge):
    rng = random.Random(0)
    base_lines = (
        [random_text(rng.randint(1, 10), seed) for seed in range(12)]
        + [random_text(9, "hot")] * 6
        + ["", " \t"]
    )
    texts = [
        "\n".join(
            add_typos(rng.choice(base_lines), rng.randint(0, 4), rng) for _ in range(4)
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            is_exact = line in seen
            is_near = not is_exact and any(
                is_fuzzy_match(line, earlier) for earlier in seen
            )
            retained_lines += [] if is_exact or is_near else [line]
            n_exact, n_near, seen = (
                n_exact + is_exact,
                n_near + is_near,
                seen | {line} if line.strip() else seen,
            )
        expected.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    assert sum(row[2] for row in expected) > 30 and sum(row[3] for row in expected) > 30
    assert_same_rows(
        collect_tuples(
            drop_repeated_lines(make_documents_df(spark, texts).repartition(5))
        ),
        expected,
    )


def test_text_shuffle_is_bounded_for_large_near_duplicate_group(
    spark, as_if_huge, monkeypatch
):
    shuffle_counts = []

    def map_cells_spy(members_df, kernel, schema, **options):
        shuffle_counts.append(members_df.count() if "text" in members_df.columns else 0)
        return map_cells(members_df, kernel, schema, **options)

    monkeypatch.setattr("shelfcast.llm.lines.map_cells", map_cells_spy)
    texts = [f"{random_text(20, 'group')} {i:03}" for i in range(300)]
    result_df = drop_repeated_lines(make_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.n_near for row in result_df.collect()] == [0] + [1] * 299
    assert sum(shuffle_counts) < 4 * len(texts)


def test_sketch_shuffle_is_bounded_when_near_duplicates_share_many_segments(
    spark, as_if_huge, monkeypatch
):
    shuffle_counts = []

    def map_cells_spy(members_df, kernel, schema, **options):
        shuffle_counts.append(
            members_df.count() if "sketch" in members_df.columns else 0
        )
        return map_cells(members_df, kernel, schema, **options)

    monkeypatch.setattr("shelfcast.llm.lines.map_cells", map_cells_spy)
    # The line and edits are synthetic.
    line = random_text(120, "family")[:520]
    texts = [f"{line[:pos]}#{line[pos + 1 :]}" for pos in range(0, 520, 13)]
    result_df = drop_repeated_lines(make_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.n_near for row in result_df.collect()] == [0] + [1] * 39
    assert sum(shuffle_counts) < 2 * len(texts)


def test_lines_sharing_only_a_common_phrase_are_not_grouped(
    spark, as_if_huge, monkeypatch
):
    shuffle_counts = []

    def map_cells_spy(members_df, kernel, schema, **options):
        shuffle_counts.append(members_df.count())
        return map_cells(members_df, kernel, schema, **options)

    monkeypatch.setattr("shelfcast.llm.lines.map_cells", map_cells_spy)
    # The lines, shared phrase and typo are synthetic.
    phrase = "as has been said so very many times before now"
    lines = [random_text(90, seed)[:400] for seed in range(300)]
    texts = [
        f"{line[: 100 + i % 16]}{phrase}{line[100 + i % 16 :]}"
        for i, line in enumerate(lines)
    ]
    result_df = drop_repeated_lines(
        make_documents_df(spark, [*texts, f"#{texts[7]}"])
    ).orderBy("doc_id")
    assert [row.n_near for row in result_df.collect()] == [0] * 300 + [1]
    assert sum(shuffle_counts) < 10


@pytest.mark.parametrize(
    "cell_sizes, needs_keys", [([9, 2, 20], False), ([70, 3], True)]
)
def test_computes_segment_keys_only_for_large_cells(
    cell_sizes, needs_keys, monkeypatch
):
    key_calls = []
    monkeypatch.setattr(
        "shelfcast.llm.lines.segment_keys",
        lambda *args: key_calls.append(1) or segment_keys(*args),
    )
    # The lines and typos are synthetic.
    rng = random.Random(0)
    cell_ids = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    texts = [
        add_typos(random_text(9, int(cell_id)), rng.randint(1, 6), rng)
        for cell_id in cell_ids
    ]
    columns = dict.fromkeys(
        ["item", "doc_id", "text_hash", "position"], np.arange(len(cell_ids))
    )
    columns |= dict.fromkeys(["opposite", "is_settled"], np.zeros(len(cell_ids), bool))
    columns |= {
        "low": cell_ids,
        "high": cell_ids,
        "text": texts,
        "size": [len(text) for text in texts],
    }
    pairs = [
        (earlier, later)
        for earlier, later in combinations(range(len(cell_ids)), 2)
        if cell_ids[earlier] == cell_ids[later]
    ]
    expected = sorted(
        {
            later
            for earlier, later in pairs
            if is_fuzzy_match(texts[earlier], texts[later])
        }
    )
    assert (
        _find_batch_duplicates(EditThreshold(), CellBatch(pa.record_batch(columns)))[
            "item"
        ].to_pylist()
        == expected
    )
    assert expected and bool(key_calls) == needs_keys


def make_repetitive_lines(count):
    """Return equal-length synthetic lines that repeat a shared word, then a word unique to each line."""
    return [
        "again " * 60 + (f"{first}{second} " * 120)
        for first, second in combinations("bcdefhjklmopqrst", 2)
    ][:count]


def test_repeated_common_word_does_not_cause_text_shuffle(spark, monkeypatch):
    shuffle_counts = []

    def map_cells_spy(members_df, kernel, schema, **options):
        shuffle_counts.append(members_df.count() if "text" in members_df.columns else 0)
        return map_cells(members_df, kernel, schema, **options)

    monkeypatch.setattr("shelfcast.llm.lines.map_cells", map_cells_spy)
    texts = make_repetitive_lines(100)
    result_df = drop_repeated_lines(
        make_documents_df(spark, [*texts, f"#{texts[7]}"])
    ).orderBy("doc_id")
    assert [row.n_near for row in result_df.collect()] == [0] * 100 + [1]
    assert sum(shuffle_counts) < 10


@pytest.mark.parametrize("copied", [[], [7]])
def test_skips_segment_keys_for_large_cell_of_dissimilar_lines(copied, monkeypatch):
    monkeypatch.setattr(
        "shelfcast.llm.lines.segment_keys", lambda *_: pytest.fail("keys were computed")
    )
    texts = make_repetitive_lines(100) + [
        f"#{make_repetitive_lines(100)[i]}" for i in copied
    ]
    columns = dict.fromkeys(
        ["item", "doc_id", "text_hash", "position"], np.arange(len(texts))
    )
    columns |= dict.fromkeys(["opposite", "is_settled"], np.zeros(len(texts), bool))
    columns |= dict.fromkeys(["low", "high"], [0] * len(texts)) | {
        "text": texts,
        "size": list(map(len, texts)),
    }
    assert _find_batch_duplicates(EditThreshold(), CellBatch(pa.record_batch(columns)))[
        "item"
    ].to_pylist() == [100] * len(copied)


def test_short_line_does_not_weaken_sketch_filter_for_its_group():
    # The lines are synthetic. The two long lines contain the same characters in a different order.
    long_line = random_text(600, "long")[:2800]
    lines = code_points(pa.array([long_line, long_line[:40], long_line[::-1]]))
    assert not may_match_in_group(
        build_sketches(lines), Ragged.of_matrix(lines.sizes[None]), EditThreshold()
    ).any()


@pytest.mark.parametrize(
    "threshold", [EditThreshold(), EditThreshold(3), EditThreshold(None, 2)]
)
def test_sketch_filter_has_no_false_negatives_in_mixed_length_groups(threshold):
    # The lines and typos are synthetic.
    rng, groups = random.Random(0), []
    for length in range(2, 190, 3):
        originals = [
            "".join(rng.choices("abcdé語😀 ", k=size))
            for size in (length, length // 3 + 1)
        ]
        groups.append(
            [
                add_typos(line, rng.randint(0, threshold.edits(len(line))), rng)
                for line in originals * 2
            ]
        )
    lines = character_bytes(pa.array(sum(groups, [])))
    candidate_mask = may_match_in_group(
        build_sketches(lines), Ragged.of_matrix(lines.sizes.reshape(-1, 4)), threshold
    )
    for group, is_candidate in zip(groups, candidate_mask.reshape(-1, 4)):
        for i, j in combinations(range(4), 2):
            assert is_candidate[[i, j]].all() or not is_fuzzy_match(
                group[i], group[j], threshold
            )


def test_handles_edge_case_rows(spark):
    long_text = random_text(20_000, "long")
    other_text = random_text(20_000, "other")
    rows = [
        (1, long_text),
        (2, long_text[:-9] + "X" + long_text[-9:]),
        (3, long_text[:-9] + other_text[:9]),
    ]
    rows += [(4, None), (5, ""), (6, "\n \n \n")]
    rows += [(7, "b\nb\nc"), (7, "b\nb\nc"), (7, "a\na"), (None, "c"), (8, "c\nd\r\nd")]
    rows += [(9, other_text[:16_000]), (10, other_text[:14_999] + "X" * 1001)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "n_near", "text_hash"
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_exact"]
    expected = [
        (1, long_text, 0, 0),
        (2, "", 0, 1),
        (3, "", 0, 1),
        *[(*row, 0, 0) for row in rows[3:6] + rows[-2:]],
    ]
    expected += [
        *[(7, "b\nc", 1, 0)] * 2,
        (7, "a\na", 0, 0),
        (None, "c", 0, 0),
        (8, "d\r\nd", 1, 0),
    ]
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", "text", "n_exact", "n_near")),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()
