"""Tests that indexing segments with trailing context finds all matches and skips lines that share only a phrase."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.kernels.arrays import KeyTable, mix64
from shelfcast.llm.kernels.edits import EditThreshold
from shelfcast.llm.kernels.texts import code_points
from shelfcast.llm.kernels.zones import (
    SegmentIndex,
    byte_matrix,
    assign_entry_shards,
    assign_strip_shards,
    build_zones,
)
from shelfcast.llm.lines import drop_repeated_lines
from tests.llm.support import make_documents_df, random_text
from tests.llm.test_lines import is_fuzzy_match, add_typos


def is_found(shorter, longer, threshold=EditThreshold(), n_shards=2):
    lines = code_points(pa.array([shorter, longer]))
    length_classes = threshold.classes(lines.sizes)
    max_edits = np.where(
        length_classes == length_classes[0], threshold.edits(lines.sizes), -1
    )
    for zone in build_zones(length_classes[0], threshold, 3):
        strips = byte_matrix(lines, zone.columns.stop)[:, zone.columns]
        (entry_rows, entries), (probe_rows, probe_shards) = zone.entries(
            strips, max_edits
        ), assign_strip_shards(zone, strips, n_shards)
        for shard in set(entry_shards := assign_entry_shards(entries, n_shards)):
            index = SegmentIndex(
                entries[entry_shards == shard], entry_rows[entry_shards == shard]
            )
            rows = probe_rows[probe_shards == shard]
            probe_hits, first_entry_rows = zone.look_up(
                strips[rows], max_edits[rows], index
            )
            if (rows[probe_hits] != first_entry_rows).any():
                return True
    return False


@pytest.mark.parametrize(
    "threshold",
    [EditThreshold(), EditThreshold(3), EditThreshold(None, 2), EditThreshold(9, 5)],
)
def test_segment_index_has_no_false_negatives(threshold):
    # The lines and typos are synthetic.
    rng = random.Random(0)
    for length in range(2, 9 * threshold.chars_per_edit, 2):
        original = random_text(50, length)[:length]
        texts = {
            original,
            *(add_typos(original, int(threshold.edits(length)), rng) for _ in range(3)),
        }
        for shorter, longer in combinations(sorted(sorted(texts), key=len), 2):
            assert not is_fuzzy_match(shorter, longer, threshold) or is_found(
                shorter, longer, threshold
            )


@pytest.mark.parametrize("replacement", ["", "#", "{}#"])
@pytest.mark.parametrize("offset", [0, 6, 7, 8, 14])
def test_finds_match_with_one_intact_segment(replacement, offset):
    # The line and edits are synthetic.
    original = random_text(100, offset)[:207]
    for intact_segment in range(13):
        edit_positions = {
            14 * segment + min(offset, 13)
            for segment in range(13)
            if segment != intact_segment
        }
        variant = "".join(
            replacement.format(char) if pos in edit_positions else char
            for pos, char in enumerate(original)
        )
        assert is_found(*sorted([original, variant], key=len))


def shares_more_than_the_spare_segments(shorter, longer, threshold):
    lines = code_points(pa.array([shorter, longer]))
    zones = build_zones(threshold.classes(len(shorter)), threshold, 3, with_spare=True)
    matched_segments = set()
    for zone in zones:
        strips = byte_matrix(lines, zone.columns.stop)[:, zone.columns]
        _, entries = zone.entries(strips[:1], threshold.edits(lines.sizes[:1]))
        if len(entries):
            index = SegmentIndex(entries, np.array(zone.segments)[: len(entries)])
            matched_segments |= set(zone.look_up(strips[1:], np.array([-1]), index)[1])
    return len(matched_segments) > zones[0].spare > 0


@pytest.mark.parametrize(
    "threshold", [EditThreshold(), EditThreshold(9), EditThreshold(None, 10)]
)
@pytest.mark.parametrize("replacements", [["#"], ["{}#"], ["", "{}#"], ["{}#", ""]])
def test_matching_lines_share_more_segments_than_spare_count(threshold, replacements):
    # The lines and edits are synthetic.
    rng = random.Random(0)
    for length in range(96, 900, 29):
        original, n_edits = random_text(250, length)[:length], int(
            threshold.edits(length)
        )
        zone = build_zones(threshold.classes(length), threshold, 3, with_spare=True)[0]
        segments = range(n_edits + 1 + zone.spare)
        for edited_segments in (
            segments[:n_edits],
            segments[-n_edits:],
            sorted(rng.sample(segments, n_edits)),
        ):
            edit_positions = [
                segment * zone.step + rng.randrange(zone.step)
                for segment in edited_segments
            ]
            edits_by_pos = dict(
                zip(
                    edit_positions,
                    np.repeat(replacements, n_edits // len(replacements)).tolist(),
                )
            )
            variant = "".join(
                edits_by_pos.get(pos, "{}").format(char)
                for pos, char in enumerate(original)
            )
            assert shares_more_than_the_spare_segments(original, variant, threshold)


def test_finds_match_when_only_common_phrase_is_intact(spark):
    # The lines and edits are synthetic.
    threshold = EditThreshold()
    phrase = random_text(30, "phrase")[:84]
    zone = build_zones(threshold.classes(368), threshold, 3, with_spare=True)[0]
    assert (zone.spare + 1) * zone.step == len(phrase)
    texts = [phrase + random_text(90, seed)[: 368 - len(phrase)] for seed in range(30)]
    edit_positions = range(len(phrase) + 3, len(phrase) + 23 * zone.step, zone.step)
    variants = [
        "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(texts[i])
        )
        for i in (0, 9)
    ]
    result_df = drop_repeated_lines(make_documents_df(spark, texts + variants))
    assert [row.n_near for row in result_df.orderBy("doc_id").collect()] == [0] * 30 + [
        1
    ] * 2


def test_single_segment_common_phrase_does_not_match():
    assert not is_found(*(f"as a matter of fact{filler * 300}" for filler in "xy"))


@pytest.mark.parametrize("n_keys", [0, 1, 5000])
def test_key_table_finds_exactly_the_inserted_keys(n_keys):
    keys = mix64(np.random.default_rng(0).integers(4000, size=n_keys))
    probe_keys = mix64(np.arange(8000))
    table = KeyTable(keys)
    hits, positions = table.find(probe_keys)
    assert (
        sorted(probe_keys[hits]) == sorted(set(keys))
        and (keys[positions] == probe_keys[hits]).all()
    )
    assert sorted([*positions, *table.repeats]) == list(range(n_keys))
    assert (keys[table.repeats] == keys[table.standing_in]).all() and set(
        table.standing_in
    ) <= set(positions)


def test_finds_near_duplicates_with_many_index_shards(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.lines.SEGMENTS_PER_SHARD", 3)
    originals = [random_text(12, seed) for seed in range(20)]
    result_df = drop_repeated_lines(
        make_documents_df(
            spark, originals + [f"#{line[:30]}{line[31:]}#" for line in originals]
        )
    )
    assert [row.n_near for row in result_df.orderBy("doc_id").collect()] == [0] * 20 + [
        1
    ] * 20
