"""Line-level deduplication: remove exact and near duplicates, with an edit distance limit proportional to line length.

Exact duplicates are found by a 128-bit digest. Distinct lines are split into segments that serve as blocking keys
(see ``kernels.zones``). Each line has spare segments and drops its most frequent keys, so boilerplate phrases do not
create candidate groups. Compact sketches filter out lines that share only a long passage or a repeated word. The
remaining candidates are shuffled into cells with their text and verified there (see ``kernels.edits``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.cells import (
    CellBatch,
    assign_cells,
    assign_hot_key_cells,
    map_cells,
    assign_small_key_cells,
)
from shelfcast.llm.frames import (
    Store,
    as_text,
    join_columns,
    let,
    make_text_udf,
    texts_by_id,
    with_group_totals,
    workspace,
)
from shelfcast.llm.kernels.arrays import (
    Ragged,
    is_run_start,
    distinct,
    mix64,
    find_sorted_positions,
    concat_ranges,
    slices_by_size,
    stable_argsort,
)
from shelfcast.llm.kernels.edits import (
    EditThreshold,
    passes_segment_filter,
    may_match_in_group,
    segment_keys,
    build_sketches,
    within_threshold,
)
from shelfcast.llm.kernels.texts import (
    CHUNK_BYTES,
    LARGE_CHUNK_BYTES,
    character_bytes,
    split_batches,
    iter_chunk_slices,
    code_points,
)
from shelfcast.llm.kernels.zones import (
    SegmentIndex,
    Zone,
    byte_matrix,
    assign_entry_shards,
    assign_strip_shards,
    build_zones,
)
from shelfcast.llm.packets import PacketSchema, bucket_hashes
from shelfcast.operators.joins import HotKeys, apply_bloom_filter
from shelfcast.session import shuffle_partitions
from shelfcast.sources.scratch import stage

# Approximate number of candidate pairs a task generates at a time. A pair counts once per shared key.
PAIRS_PER_BATCH = 1 << 19
# Strips and index entries are several times larger than their lines, so they are shuffled in about N_WAVES waves,
# with a target size of at least MIN_WAVE_CHARS characters each.
N_WAVES = 4
MIN_WAVE_CHARS = 1 << 24
# Lines are stored sorted by length in pages of this size, so a wave can skip most of the lines it does not need.
LINES_PER_PAGE = 500
# A wave reads few lines from each file, so its input is coalesced to about this many characters per task.
CHARS_PER_TASK = 1 << 23
# Approximate maximum number of segments per shard of a zone's index. A task holds one shard in memory at a time.
SEGMENTS_PER_SHARD = 1 << 22
# Links are aggregated in buckets that each cover about this many characters of input.
CHARS_PER_BUCKET = 1 << 23
# Larger key groups are too big to compare sketches in one task. They skip the sketch filter and go on to the cells.
MAX_SKETCH_GROUP_SIZE = 2048
# Keys with at least this many candidate lines are merged where their groups overlap.
MIN_MERGE_GROUP_SIZE = 32
# Up to this cell size, comparing all pairs is cheaper than finding shared keys.
MAX_UNKEYED_LINES = 48
# Without segment keys, this many times more lines fit in the same memory.
UNKEYED_ROOM = 3

# The bucket is a shard. Its data are either index entries, or probe strips with their lines' edit budgets.
SHARDS = PacketSchema(item=np.int64, edits=np.int32, data=np.uint8)
_SHARD_KEY_COLUMNS = ("length_class", "zone", "bucket", "is_strip")
# The links found in one zone. All links of an item go to the same bucket.
LINKS = PacketSchema(
    key=np.int64, item=np.int64, places=np.int32, segments=np.int32, spare=np.int32
)
# Maps each length class to its zones and their shard counts.
ShardLayout = dict[int, list[tuple[Zone, int]]]


def drop_repeated_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text`` and count them in ``n_exact`` and ``n_near``.

    All rows and columns are kept. Null text stays null, and a text that loses every line becomes empty. Rows with a
    null id are unchanged. Among rows that share an id, those with the greatest text are treated as one document and
    updated identically; the others are unchanged. Existing count columns are overwritten. Empty input gives an empty
    result.
    """
    removals = find_repeated_lines(docs, threshold).groupBy("doc_id", "text_hash")
    removals = removals.agg(
        collect_list("position").alias("positions"),
        count_if("is_exact").alias("n_exact"),
    )
    # Use n_exact as the temporary struct column, since it is overwritten anyway.
    joined = join_columns(
        docs, removals.select("doc_id", struct("*").alias("n_exact")), "doc_id"
    )
    removal = col("n_exact")
    joined = joined.withColumn(
        "n_exact", when(removal["text_hash"] == xxhash64(as_text("text")), removal)
    )
    return joined.withColumns(
        {
            "text": when(removal.isNull(), col("text")).otherwise(
                _remove_lines_at(as_text("text"), removal["positions"])
            ),
            "n_exact": coalesce(removal["n_exact"], lit(0)),
            "n_near": coalesce(size(removal["positions"]) - removal["n_exact"], lit(0)),
        }
    )


def find_repeated_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, 0-based ``position`` and ``is_exact`` for each line matching an earlier one.

    Lines are split on line feeds and ordered by id, then position. The earlier line may itself be a duplicate. Edit
    distance is measured in code points over the full line, whatever its length. Blank lines never match. Rows that
    share an id are treated as one document with the greatest of their texts. Rows with a null id or text are ignored,
    as are other columns.
    """
    location_cols = ["doc_id", "text_hash", "position"]
    with workspace(docs.sparkSession) as store:
        texts = texts_by_id(docs).withColumn("text_hash", xxhash64("text"))
        # A line's shuffle partition depends on its chunk. Sort so that task retries produce the same chunks.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        lines = _flag_exact_duplicates(
            sorted_texts.mapInArrow(_explode_lines, _LINES_SCHEMA)
        )
        lines = store(
            lines.sortWithinPartitions("is_copy", "size"), page_rows=LINES_PER_PAGE
        )
        unique_lines = lines.where("NOT is_copy").drop("is_copy")
        shared_keys = _remap_to_dominant_keys(
            _select_required_postings(
                _find_shared_segments(unique_lines, threshold, store), store
            ),
            store,
        )
        candidates = store(apply_bloom_filter(unique_lines, shared_keys, ["item"]))
        postings = _remap_to_dominant_keys(
            store(
                _filter_postings_by_sketch(candidates, shared_keys, threshold, store)
            ),
            store,
        )
        near_duplicates = _find_near_duplicates(
            candidates, _merge_redundant_keys(postings, store), threshold, store
        ).select(location_cols)
        exact_duplicates = lines.where("is_copy").select(
            *location_cols, lit(True).alias("is_exact")
        )
        return stage(
            exact_duplicates.unionByName(
                near_duplicates.distinct().withColumn("is_exact", lit(False))
            )
        )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)


_LINES_SCHEMA = "doc_id bigint, text_hash bigint, position int, size bigint, digest binary, is_copy boolean, text string"


def _explode_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode id-sorted texts into non-blank lines. Duplicates within a chunk are flagged and get a null text."""
    for chunk in split_batches(batches, LARGE_CHUNK_BYTES):
        line_lists = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines = line_lists.flatten()
        n_lines = pc.list_value_length(line_lists).to_numpy()
        is_non_blank = pc.and_(
            pc.not_equal(lines, ""), pc.invert(pc.utf8_is_space(lines))
        )
        lines = lines.filter(is_non_blank)
        docs = chunk.drop_columns("text").take(
            line_lists.value_parent_indices().filter(is_non_blank)
        )
        encoded = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = pa.array(
            [blake2b(line, digest_size=16).digest() for line in encoded], pa.binary()
        )
        is_duplicate = ~is_run_start(
            np.maximum.accumulate(digests.dictionary_encode().indices.to_numpy())
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "position": pa.array(concat_ranges(0, n_lines), pa.int32()).filter(
                    is_non_blank
                ),
                "size": pc.utf8_length(lines).cast(pa.int64()),
                "digest": digests,
                "is_copy": is_duplicate,
                "text": pc.if_else(is_duplicate, None, lines),
            }
        )


def _flag_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Assign line ids and flag all but the first of identical lines. Already flagged rows are salted to limit skew."""
    salt = when(col("is_copy"), col("doc_id"))
    rank = row_number().over(
        Window.partitionBy("digest", salt).orderBy("doc_id", "position")
    )
    flagged = lines.withColumn("is_copy", col("is_copy") | (rank > 1)).drop("digest")
    text = when(~col("is_copy"), col("text"))
    return flagged.withColumns({"text": text, "item": monotonically_increasing_id()})


_LINKS_SCHEMA = (
    "key bigint, item bigint, places bigint, segments bigint, spare bigint, home bigint"
)


def _find_shared_segments(
    lines: DataFrame, threshold: EditThreshold, store: Store
) -> DataFrame:
    """Link each ``item`` to the first owners of the segments it contains, excluding self-links.

    ``places`` counts the matching positions, and ``segments`` the matches among the line's own segments. ``key`` is
    the id of the first owner, which merges the many per-segment groups that near duplicates would otherwise form.
    A line's ``home`` is its smallest key with ``places`` greater than both 1 and ``spare``.

    Length classes are processed in waves. Each wave's shuffle files are released before the next wave starts.
    """
    class_floors = threshold.floors()
    bin_width = threshold.chars_per_edit
    totals = lines.groupBy((col("size") - col("size") % bin_width).alias("size")).agg(
        F.sum("size"), count("*")
    )
    sizes, *totals = (column.to_numpy() for column in totals.toArrow().columns)
    char_counts, line_counts = (
        np.bincount(threshold.classes(sizes), total, minlength=1).astype(np.int64)
        for total in totals
    )
    schema = f"{SHARDS.schema}, length_class bigint, zone bigint, is_strip boolean"
    wave_links = []
    n_buckets = max(
        int(char_counts.sum()) // CHARS_PER_BUCKET,
        shuffle_partitions(lines.sparkSession),
    )
    for wave in slices_by_size(
        char_counts, max(char_counts.sum() // N_WAVES, MIN_WAVE_CHARS)
    ):
        layout = {
            length_class: _plan_zone_shards(
                length_class, int(line_counts[length_class]), threshold
            )
            for length_class in range(len(line_counts))[wave]
            if line_counts[length_class]
        }
        min_size = int(class_floors[wave.start])
        max_size = int(
            class_floors[wave.stop] + threshold.edits(class_floors[wave.stop])
        )
        wave_lines = lines.where(col("size").between(min_size, max_size)).select(
            "item", "size", "text"
        )
        wave_lines = wave_lines.coalesce(
            int(totals[0][(min_size <= sizes) & (sizes <= max_size)].sum())
            // CHARS_PER_TASK
            + 1
        )
        packets = wave_lines.mapInArrow(
            partial(_route_to_shards, threshold, layout), schema
        )
        packets = packets.repartition(*_SHARD_KEY_COLUMNS[:-1]).sortWithinPartitions(
            *_SHARD_KEY_COLUMNS
        )
        wave_links.append(
            store(
                packets.mapInArrow(
                    partial(_link_to_owners, layout, n_buckets), LINKS.schema
                )
            )
        )
    return store(
        reduce(DataFrame.union, wave_links)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_links, _LINKS_SCHEMA)
    )


def _aggregate_bucket_links(packets: pa.Table) -> pa.Table:
    """Sum a bucket's link counts across zones and add each line's ``home`` key."""
    links = _sum_link_counts(
        pa.table(LINKS.unpack(packets), list(LINKS.fields)), ["key", "item", "spare"]
    )
    strong_links = links.filter(
        pc.greater(links["places"], pc.max_element_wise(links["spare"], 1))
    )
    home_keys = strong_links.group_by("item", use_threads=False).aggregate(
        [("key", "min")]
    )
    home_key = home_keys["key_min"].take(pc.index_in(links["item"], home_keys["item"]))
    return pa.table(
        {
            **{name: links[name].cast(pa.int64()) for name in LINKS.fields},
            "home": home_key,
        }
    )


def _sum_link_counts(links: pa.Table, group_cols: list[str]) -> pa.Table:
    sums = links.group_by(group_cols, use_threads=False).aggregate(
        [("places", "sum"), ("segments", "sum")]
    )
    return sums.rename_columns({"places_sum": "places", "segments_sum": "segments"})


def _select_required_keys(
    links: DataFrame, hot_keys: HotKeys, store: Store
) -> DataFrame:
    """Return each ``key`` that some owner cannot drop, with the minimum ``still_spare`` segment count of such owners.

    A matching line contains more than ``spare`` of the shorter line's segments. Each line can therefore drop the keys
    of up to that many segments, most frequent first.
    """
    # Under the first owner's own key, the maximum of places is an upper bound on the segments any match shares.
    key_stats = store(
        links.groupBy("key", "spare").agg(
            count("*").alias("holders"), F.max("places").alias("segments")
        )
    )
    owner_links = hot_keys.join(
        links.where("segments > 0").drop("places", "home"),
        key_stats.select("key", "holders"),
        "key",
    )
    owner_links = owner_links.unionByName(key_stats.withColumn("item", col("key")))
    exceeds_spare = col("segments") > col("spare")
    cumulative_segments = F.sum("segments").over(
        Window.partitionBy("item").orderBy(exceeds_spare, desc("holders"), "key")
    )
    owner_links = owner_links.withColumn(
        "still_spare", col("spare") - cumulative_segments + col("segments")
    ).where("segments > still_spare")
    return owner_links.groupBy("key").agg(F.min("still_spare").alias("still_spare"))


def _select_required_postings(links: DataFrame, store: Store) -> DataFrame:
    """Return (``key``, ``item``) postings in which any two matching lines share a key.

    If a key's first owner has a smaller home key, the key is remapped to it. Lines with that home key get a single
    posting for all such keys, so postings grow linearly rather than quadratically with a near-duplicate group.
    """
    hot_keys = HotKeys(links, ["key"], ["item"])
    home_links = links.where("key = home")
    key_mapping = home_links.where("home < item").selectExpr(
        "item AS key", "home AS name"
    )
    required_keys = store(
        _select_required_keys(links, hot_keys, store).join(key_mapping, "key", "left")
    )
    key_postings = hot_keys.join(links, required_keys, "key").where(
        "places > still_spare AND (name = home) IS NOT TRUE"
    )
    key_postings = key_postings.select("name", "key", "item").union(
        required_keys.selectExpr("name", "key", "key AS item")
    )
    home_postings = hot_keys.join(
        home_links,
        required_keys.selectExpr("name AS key").dropna().distinct(),
        "key",
        "left_semi",
    )
    postings = key_postings.selectExpr("coalesce(name, key) AS key", "item").union(
        home_postings.select("key", "item")
    )
    return store(postings.distinct())


def _plan_zone_shards(
    length_class: int, n_lines: int, threshold: EditThreshold
) -> list[tuple[Zone, int]]:
    zones = build_zones(
        length_class, threshold, SEGMENTS_PER_SHARD // n_lines, with_spare=True
    )
    return [
        (zone, -(-n_lines * len(zone.segments) // SEGMENTS_PER_SHARD)) for zone in zones
    ]


def _route_to_shards(
    threshold: EditThreshold, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route a line's index entries to its own length class, and its strips to each class it must probe.

    A line probes the classes that may contain a match of equal or shorter length.
    """

    def with_shard_key(
        packets: pa.RecordBatch, **shard_key: int | bool
    ) -> pa.RecordBatch:
        for name, value in shard_key.items():
            packets = packets.append_column(name, pa.repeat(value, len(packets)))
        return packets

    for chunk in split_batches(batches, LARGE_CHUNK_BYTES):
        sizes = chunk["size"].to_numpy()
        own_class = threshold.classes(sizes)
        min_class = threshold.classes(sizes - threshold.edits(sizes))
        for length_class, zones in layout.items():
            probe_rows = np.flatnonzero(
                (min_class <= length_class) & (length_class <= own_class)
            )
            if not (zones and len(probe_rows)):
                continue
            matrix = byte_matrix(
                character_bytes(chunk["text"].take(probe_rows)),
                zones[-1][0].columns.stop,
            )
            items = chunk["item"].to_numpy()[probe_rows]
            edits = np.where(
                own_class[probe_rows] == length_class,
                threshold.edits(sizes[probe_rows]),
                -1,
            )
            for zone_id, (zone, n_shards) in enumerate(zones):
                strips = np.ascontiguousarray(matrix[:, zone.columns])
                rows, entries = zone.entries(strips, edits)
                with_zone_key = partial(
                    with_shard_key, length_class=length_class, zone=zone_id
                )
                if len(rows):
                    shards = assign_entry_shards(entries, n_shards)
                    data = entries[:, None].view(np.uint8)
                    yield with_zone_key(
                        SHARDS.pack(
                            shards, items[rows], np.empty((len(rows), 0)), data
                        ),
                        is_strip=False,
                    )
                rows, shards = assign_strip_shards(zone, strips, n_shards)
                yield with_zone_key(
                    SHARDS.pack(shards, items[rows], edits[rows], strips[rows]),
                    is_strip=True,
                )


def _link_to_owners(
    layout: ShardLayout, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each line to the first owners of the segments it contains.

    A shard's entries must arrive first to build the index. Its strips are then streamed as probes.
    """

    def iter_shard_chunks() -> Iterator[tuple[tuple, pa.Table]]:
        for batch in batches:
            key_columns = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in _SHARD_KEY_COLUMNS
            ]
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(*key_columns)), len(batch)]
            ):
                for rows in iter_chunk_slices(
                    batch["data"][start:stop], LARGE_CHUNK_BYTES
                ):
                    yield tuple(column[start] for column in key_columns), pa.table(
                        batch[start:stop][rows]
                    )

    indexed_shard = index = None
    for (*shard, is_strip), chunks in groupby(iter_shard_chunks(), itemgetter(0)):
        parts, (zone, _) = (SHARDS.unpack(packets) for _, packets in chunks), layout[
            shard[0]
        ][shard[1]]
        if not is_strip:
            index = None
            items, _, data = map(np.concatenate, zip(*parts))
            indexed_shard = shard
            index = SegmentIndex(data.view(np.int64), items)
        elif shard == indexed_shard:
            for items, edits, data in parts:
                links = _probe_segment_index(
                    zone, index, items, edits, data.reshape(len(items), -1)
                )
                if len(links):
                    buckets = bucket_hashes(links["item"].to_numpy()) % n_buckets
                    yield LINKS.pack(
                        buckets, *(links[name].to_numpy() for name in LINKS.fields)
                    )


def _probe_segment_index(
    zone: Zone,
    index: SegmentIndex,
    items: np.ndarray,
    edits: np.ndarray,
    strips: np.ndarray,
) -> pa.Table:
    hits = []
    for part in slices_by_size(np.full(len(items), strips.shape[1]), CHUNK_BYTES):
        rows, owners = zone.look_up(strips[part], edits[part], index)
        hits.append(
            np.array([rows + part.start, owners])[:, owners != items[part][rows]]
        )
    rows, owners = np.concatenate(hits, axis=1)
    matched_rows = distinct(rows)
    segment_rows, segment_owners = zone.look_up_own(
        strips[matched_rows], edits[matched_rows], index
    )
    keys = np.append(owners, segment_owners)
    link_items = items[np.append(rows, matched_rows[segment_rows])]
    is_own_segment = np.repeat([0, 1], [len(rows), len(segment_rows)])
    links = pa.table(
        {
            "key": keys,
            "item": link_items,
            "places": 1 - is_own_segment,
            "segments": is_own_segment,
        }
    ).filter(keys != link_items)
    links = _sum_link_counts(links, ["key", "item"])
    return links.append_column("spare", pa.repeat(zone.spare, len(links)))


def _remap_to_dominant_keys(postings: DataFrame, store: Store) -> DataFrame:
    """Remap each key to the key that is the largest group for a majority of its lines. They still share a key.

    Near duplicates share one key per segment, plus one per edit that two of them have in common. These keys grow
    faster than the group itself and are merged here. A key that unrelated lines share by chance has no such majority
    and is left unchanged.
    """
    hot_keys = HotKeys(postings, ["key"], ["item"])
    group_sizes = store(postings.groupBy("key").agg(count("*").alias("holders")))
    dominant_key = F.max(struct("holders", "key")).over(Window.partitionBy("item"))[
        "key"
    ]
    votes = (
        hot_keys.join(postings, group_sizes, "key")
        .withColumn("largest", dominant_key)
        .where("largest != key")
    )
    votes = votes.groupBy("key", "holders", "largest").agg(count("*").alias("votes"))
    key_mapping = store(votes.where("2 * votes > holders").select("key", "largest"))
    remapped = hot_keys.join(postings, key_mapping, "key", "left").withColumn(
        "key", coalesce("largest", "key")
    )
    return store(remapped.drop("largest").distinct())


def _filter_postings_by_sketch(
    lines: DataFrame, postings: DataFrame, threshold: EditThreshold, store: Store
) -> DataFrame:
    """Return ``key``, ``item`` and ``size`` for postings whose sketches do not rule out a match under that key."""
    counted_postings = store(
        with_group_totals(postings, "key", "item", holders=(F.sum, lit(1)))
    )
    is_hot_key = col("holders") > MAX_SKETCH_GROUP_SIZE
    sketch_udf = make_text_udf(
        lambda texts: build_sketches(character_bytes(texts)).to_binaries(), "binary"
    )
    members = counted_postings.where(~is_hot_key).selectExpr(
        "item", "key AS low", "key AS high", "false AS opposite"
    )
    members = members.join(
        lines.select("item", "size", sketch_udf("text").alias("sketch")).hint(
            "shuffle_hash"
        ),
        "item",
    )
    candidates = map_cells(
        members,
        partial(_filter_members_by_sketch, threshold),
        "key bigint, item bigint, size bigint",
    )
    return candidates.unionByName(
        counted_postings.where(is_hot_key)
        .join(lines.select("item", "size"), "item")
        .drop("holders")
    )


def _filter_members_by_sketch(
    threshold: EditThreshold, groups: CellBatch
) -> pa.RecordBatch:
    sketches = Ragged.of_bytes(groups.rows["sketch"], np.uint64)
    lengths = Ragged(groups.offsets, groups["size"])
    members = pa.record_batch(
        {"key": groups["low"], "item": groups["item"], "size": groups["size"]}
    )
    return members.filter(may_match_in_group(sketches, lengths, threshold))


def _merge_redundant_keys(postings: DataFrame, store: Store) -> DataFrame:
    """Merge the overlapping keys of large near-duplicate groups. Lines that shared a key still share one."""
    counted_postings = store(
        with_group_totals(postings, "key", "item", holders=(F.sum, lit(1)))
    )
    is_frequent = col("holders") >= MIN_MERGE_GROUP_SIZE
    frequent_postings = counted_postings.where(is_frequent).withColumn(
        "own", F.min("key").over(Window.partitionBy("item"))
    )
    merged = with_group_totals(
        frequent_postings, "key", "item", least=(F.min, col("own"))
    )
    merged = merged.selectExpr("least AS key", "item", "size").distinct()
    return store(
        merged.unionByName(counted_postings.where(~is_frequent).drop("holders"))
    )


def _slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Map keys to slots in a hash table whose size is the next power of two above ``n_slots``."""
    return keys & ((1 << n_slots.bit_length()) - 1)


def _look_up(
    index_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the probes found in ``index_keys``, and their ranks among the distinct index keys.

    A hash bitmap rejects most misses before the binary search.
    """
    is_occupied = np.zeros(32 * len(index_keys) + 1, bool)
    is_occupied[_slots(index_keys, 16 * len(index_keys))] = True
    candidates = np.flatnonzero(is_occupied[_slots(probe_keys, 16 * len(index_keys))])
    ranks = find_sorted_positions(distinct(index_keys), probe_keys[candidates])
    return candidates[ranks >= 0], ranks[ranks >= 0]


def _find_near_duplicates(
    lines: DataFrame, postings: DataFrame, threshold: EditThreshold, store: Store
) -> DataFrame:
    """Return the lines that match an earlier line with which they share a key.

    A small group forms a single cell. Large groups are first deduplicated block by block, for as long as each pass
    halves them. Confirmed duplicates (``is_settled``) remain match candidates for the other lines but are not compared
    with each other, so the work is linear in the size of a near-duplicate group.
    """

    def find_matches(members: DataFrame) -> DataFrame:
        schema = "item bigint, doc_id bigint, text_hash bigint, position int"
        return map_cells(
            members.join(lines, "item"),
            partial(_find_batch_duplicates, threshold),
            schema,
            is_costly=True,
        )

    def flag_known_duplicates(df: DataFrame) -> DataFrame:
        if not duplicate_dfs:
            return df.withColumn("is_settled", lit(False))
        known_duplicates = reduce(DataFrame.union, duplicate_dfs).select(
            "item", lit(True).alias("is_settled")
        )
        return df.join(known_duplicates, "item", "left").fillna(False, "is_settled")

    (members, hot_postings), duplicate_dfs = assign_small_key_cells(postings, store), []
    if hot_postings.isEmpty():
        return find_matches(flag_known_duplicates(members))
    while n_hot_members := (
        hot_members := store(
            assign_hot_key_cells(
                flag_known_duplicates(hot_postings).where("NOT is_settled")
            )
        )
    ).count():
        duplicate_dfs.append(
            store(find_matches(hot_members.withColumn("is_settled", lit(False))))
        )
        if 2 * duplicate_dfs[-1].count() < n_hot_members:
            break
    members = members.unionByName(
        assign_cells(flag_known_duplicates(hot_postings), store, passive="is_settled")
    )
    return reduce(
        DataFrame.union, duplicate_dfs, find_matches(flag_known_duplicates(members))
    )


def _find_batch_duplicates(
    threshold: EditThreshold, cells: CellBatch
) -> pa.RecordBatch:
    """Return the lines not yet flagged that match an earlier line in their cell, processing a few cells at a time."""
    cells = _prune_cells_by_sketch(threshold, cells)
    n_lines = np.diff(cells.offsets)
    n_chars = Ragged(cells.offsets, cells["size"]).sums()
    is_duplicate = np.zeros(len(cells.rows), bool)
    is_keyed = n_lines > MAX_UNKEYED_LINES
    # Verification is vectorised across pairs, so batch lines of similar length together.
    order = np.lexsort((n_chars // n_lines, is_keyed))
    for part in slices_by_size(
        np.where(is_keyed, CHUNK_BYTES, n_chars // UNKEYED_ROOM + 1)[order], CHUNK_BYTES
    ):
        rows = concat_ranges(cells.offsets[order[part]], n_lines[order[part]])
        is_duplicate[rows] = _find_cell_duplicates(
            threshold, CellBatch(cells.rows.take(rows))
        )
    return cells.rows.select(["item", "doc_id", "text_hash", "position"]).filter(
        is_duplicate & ~cells["is_settled"]
    )


def _prune_cells_by_sketch(threshold: EditThreshold, cells: CellBatch) -> CellBatch:
    """Drop lines from large cells when their sketches rule out any match there. Sketches are cheaper than keys."""
    n_lines = np.diff(cells.offsets)
    keep_mask = np.ones(len(cells.rows), bool)
    large_cells = np.flatnonzero(n_lines > MAX_UNKEYED_LINES)
    for part in slices_by_size(
        Ragged(cells.offsets, cells["size"]).sums()[large_cells], CHUNK_BYTES
    ):
        rows = Ragged(cells.offsets, np.arange(len(keep_mask))).take(large_cells[part])
        sketches = build_sketches(character_bytes(cells.rows["text"].take(rows.values)))
        keep_mask[rows.values] = may_match_in_group(
            sketches, rows.holding(cells["size"][rows.values]), threshold
        )
    return CellBatch(cells.rows.filter(keep_mask))


def _find_cell_duplicates(threshold: EditThreshold, cells: CellBatch) -> np.ndarray:
    """Return a mask of the lines that are known duplicates or match an earlier line in their cell.

    One match is enough, so each line tries the earliest candidate per key, then growing batches until it matches.
    """
    lines = code_points(cells.rows["text"])
    probe_rows, starts, n_remaining, candidates = _find_earlier_candidates(
        lines, cells, threshold
    )
    is_duplicate = cells["is_settled"].copy()
    checked_pairs = [np.zeros(0, np.int64)]
    batch_size = 1
    while (is_active := (n_remaining > 0) & ~is_duplicate[probe_rows]).any():
        probe_rows = probe_rows[is_active]
        starts = starts[is_active]
        n_remaining = n_remaining[is_active]
        counts = np.minimum(n_remaining, batch_size)
        checked_pairs = [np.sort(np.concatenate(checked_pairs))]
        for part in slices_by_size(counts, PAIRS_PER_BATCH):
            pairs = (
                np.repeat(probe_rows[part], counts[part]) * len(lines)
                + candidates[concat_ranges(starts[part], counts[part])]
            )
            pairs = distinct(pairs)
            checked_pairs.append(
                pairs[
                    ~is_duplicate[pairs // len(lines)]
                    & (find_sorted_positions(checked_pairs[0], pairs) < 0)
                ]
            )
            is_duplicate[
                _verify_candidate_pairs(
                    lines, *np.divmod(checked_pairs[-1], len(lines)), threshold
                )
            ] = True
        starts = starts + counts
        n_remaining = n_remaining - counts
        batch_size = 8 * batch_size
    return is_duplicate


def _verify_candidate_pairs(
    lines: Ragged, later: np.ndarray, earlier: np.ndarray, threshold: EditThreshold
) -> np.ndarray:
    """Return the later line of each matching pair, applying the cheapest filters first."""
    longer, shorter = np.where(
        lines.sizes[later] > lines.sizes[earlier], (later, earlier), (earlier, later)
    )
    remaining = np.flatnonzero(
        lines.sizes[longer] - lines.sizes[shorter]
        <= threshold.edits(lines.sizes[shorter])
    )
    remaining = remaining[
        passes_segment_filter(lines, later[remaining], earlier[remaining], threshold)
    ]
    return later[
        remaining[
            within_threshold(lines, longer[remaining], shorter[remaining], threshold)
        ]
    ]


def _find_earlier_candidates(
    lines: Ragged, cells: CellBatch, threshold: EditThreshold
) -> tuple[np.ndarray, ...]:
    """For each line and key, find the earlier lines in its cell that share the key as a segment of either line.

    In a two-sided cell, candidates come from the opposite side. Returns the line indices in corpus order (once per
    key), the start offsets of their candidates, the candidate counts, and the flat array of candidates.
    """
    if np.diff(cells.offsets).max() > MAX_UNKEYED_LINES:
        keys, is_own_segment = segment_keys(lines, threshold)
    else:
        keys = Ragged.of_matrix(np.zeros((len(lines), 1), np.int64))
        is_own_segment = np.ones(len(lines), bool)
    key_rows = keys.owners()
    line_ranks = np.argsort(np.lexsort((cells["position"], cells["doc_id"])))
    own_side = (
        2 * np.repeat(cells.offsets[:-1], np.diff(cells.offsets)) + cells["opposite"]
    )
    other_side = own_side ^ (cells["low"] != cells["high"])
    index_keys = keys.values[is_own_segment] + mix64(own_side)[key_rows[is_own_segment]]
    hits, segment_ids = _look_up(index_keys, keys.values + mix64(other_side)[key_rows])
    # Each segment has two posting lists: an even id for its owners, and the next id for the lines that probe it.
    list_ids = np.concatenate(
        [2 * np.unique(index_keys, return_inverse=True)[1], 2 * segment_ids + 1]
    )
    members = np.concatenate([key_rows[is_own_segment], key_rows[hits]])
    # Deduplicate postings, since a line that repeats a phrase has the same key at many positions.
    postings = distinct(list_ids * len(lines) + line_ranks[members])
    list_ids, posting_ranks = np.divmod(postings, len(lines))
    members = np.argsort(line_ranks)[posting_ranks]
    search_keys = (list_ids ^ 1) * len(lines)
    rank_order = stable_argsort(posting_ranks)
    starts, stops = np.searchsorted(
        postings, (search_keys, search_keys + posting_ranks)
    )[:, rank_order]
    return members[rank_order], starts, stops - starts, members
