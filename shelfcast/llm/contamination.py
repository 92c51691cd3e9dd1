"""Detect benchmark contamination in pure Spark SQL, including copies with changed numbers, names and units.

A text's *template* is its lowercased tokens, with a typed placeholder in the *slot* of each number, unit and name.
Sliding windows over the templates are joined by hash. Matches at the same offset form an occurrence, which counts if
its slot substitutions are consistent: every "Ann" in the item must map to the same name in the document.

A capitalised word may be a name or just the start of a sentence, so each text gets two template variants, with and
without name slots. The second variant detects copies with changed capitalisation or punctuation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.frames import as_text, salted_join, workspace
from shelfcast.operators.joins import HotKeys, apply_bloom_filter, broadcast_if_small
from shelfcast.sources.scratch import stage

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
_TEMPLATE_VARIANTS = ("named", "unnamed")
# N-grams of this length rarely match by chance.
PROBE_TOKENS = 6

# Tokens are words, numbers (including separators) and unit symbols. Everything else is a delimiter.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[%°$€£¥]"
# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money: nouns with a regular plural, then symbols and other forms.
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram ton
    ounce pound milliliter liter millilitre litre cup gallon second minute hour day week month year cent dollar euro
    degree
""".split()
OTHER_UNITS = "mm cm m km ft mi inch inches foot feet mg g kg oz lb lbs ml l s min h hr mph % percent ° $ € £ ¥".split()


@dataclass(frozen=True)
class OverlapThreshold:
    """A document is contaminated if matching windows cover ``min_share`` or ``min_tokens`` of an item's tokens.

    Items shorter than ``window`` form a single window, and items shorter than ``shortest_item`` are skipped.
    ``max_conflicts`` is the fraction of an occurrence's slots that may conflict, as numbers can be equal by chance.
    """

    window: int = 8
    min_share: float = 0.6
    min_tokens: int = 13
    shortest_item: int = 5
    max_conflicts: float = 0.1


def flag_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Check the full ``text`` of each row in ``docs`` for items from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, their maximum ``coverage``, and whether any of them
    is ``reparameterised``. Null or empty texts in either table never match, nor do items with a null id. Identical
    items are all reported. Matching depends only on the text, so duplicate rows and duplicate or null ids each produce
    an output row. Other columns are ignored. If the benchmark is empty, no rows are flagged.
    """
    doc_digests = docs.select("doc_id", _text_digest().alias("digest"))
    joined = HotKeys(doc_digests, ["digest"]).join(
        doc_digests,
        find_contaminated_texts(docs, benchmark, threshold),
        "digest",
        "left",
    )
    return joined.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated_docs`` would not flag, preserving all columns."""
    keyed_docs = docs.select(_text_digest().alias("digest"), struct("*").alias("row"))
    clean_docs = HotKeys(keyed_docs, ["digest"]).join(
        keyed_docs,
        find_contaminated_texts(docs, benchmark, threshold),
        "digest",
        "left_anti",
    )
    return clean_docs.select("row.*")


def find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Return the ``flag_contaminated_docs`` results per distinct contaminated text, keyed by SHA-256 ``digest``."""
    with workspace(docs.sparkSession) as store:
        items = _with_templates(
            benchmark.select("item_id", as_text("text").alias("text"))
            .dropna()
            .distinct()
        )
        items = items.withColumn("n_tokens", size("values")).where(
            col("n_tokens") >= threshold.shortest_item
        )
        width = least("n_tokens", lit(threshold.window))
        all_starts = sequence(lit(0), "n_tokens")
        index = _explode_windows(items, all_starts, [width], "item_id", "n_tokens")
        index = store(index.withColumnRenamed("position", "item_position"))
        # Safe to collect: the number of distinct widths is bounded by the window size.
        widths = [
            row[0] for row in index.select(size("values")).distinct().collect()
        ] or [threshold.window]
        texts = docs.select(
            _text_digest().alias("digest"), as_text("text").alias("text")
        )
        candidate_starts = store(
            _find_candidate_starts(_with_templates(texts), index, min(widths))
        )
        candidates = _with_templates(
            apply_bloom_filter(texts, candidate_starts, ["digest"])
            .distinct()
            .join(candidate_starts, "digest")
        )
        windows = store(
            _explode_windows(
                candidates, col("starts"), list(map(lit, widths)), "digest"
            )
        )
        index = index.withColumnRenamed("values", "item_values").drop("template")
        return stage(
            _aggregate_matches(salted_join(windows, index, "key", "digest"), threshold)
        )


def _text_digest() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased tokens (``values``) and its templates with and without name slots."""
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]

    def mask_number_or_unit(value: Column) -> Column:
        is_number = (value < ":") & (value >= "0") | value.isin(NUMBER_WORDS)
        return when(is_number, NUMBER).when(value.isin(units), UNIT).otherwise(value)

    def mask_name(word: Column, position: Column) -> Column:
        return when(
            (word != col("tokens")[position]) & ~_is_slot(word), NAME
        ).otherwise(word)

    texts = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    ).drop("text")
    texts = texts.withColumn("values", transform("tokens", lambda token: lower(token)))
    texts = texts.withColumn("unnamed", transform("values", mask_number_or_unit))
    return texts.withColumn("named", transform("unnamed", mask_name)).drop("tokens")


def _is_slot(word: Column) -> Column:
    return word.startswith("<")


def _find_candidate_starts(
    texts: DataFrame, index: DataFrame, min_width: int
) -> DataFrame:
    """Return candidate ``starts`` per ``digest`` for windows of at least ``min_width`` tokens, with no false negatives.

    This is the only step that scans every token. It hashes short n-grams (probes) at a stride that guarantees a full
    probe in every window, then joins them against all probes from the indexed windows.
    """
    probe_length = min(min_width, PROBE_TOKENS)
    stride = min_width - probe_length + 1

    def hash_probes(template: Column, step: int) -> Column:
        starts = when(
            size(template) >= probe_length,
            sequence(lit(0), size(template) - probe_length, lit(step)),
        )
        return transform(
            starts,
            lambda start: xxhash64(
                *[template[start + offset] for offset in range(probe_length)]
            ),
        )

    index_probes = index.select(
        explode(hash_probes(col("template"), 1)).alias("probe")
    ).distinct()
    text_probes = texts.select(
        "digest",
        explode(
            array(
                *[hash_probes(col(variant), stride) for variant in _TEMPLATE_VARIANTS]
            )
        ),
    )
    candidates = apply_bloom_filter(
        text_probes.select("digest", posexplode("col").alias("number", "probe")),
        index_probes,
        ["probe"],
    )
    matches = candidates.join(broadcast_if_small(index_probes), "probe")
    position = col("number") * stride
    starts = matches.select(
        "digest", explode(sequence(position - stride + 1, position)).alias("start")
    )
    return (
        starts.distinct().groupBy("digest").agg(collect_list("start").alias("starts"))
    )


def _explode_windows(
    texts: DataFrame, starts: Column, widths: Sequence[Column], *passthrough_cols: str
) -> DataFrame:
    """Return one row per window and variant, with its ``position``, ``template``, ``values`` and hashed ``key``."""

    def build_windows(template_col: str, width: Column) -> Column:
        def slice_window(start: Column) -> Column:
            template = F.slice(template_col, start + 1, width)
            values = F.slice("values", start + 1, width)
            return struct(
                start.alias("position"),
                template.alias("template"),
                values.alias("values"),
            )

        return transform(
            F.filter(
                starts, lambda start: start.between(0, size(template_col) - width)
            ),
            slice_window,
        )

    windows = texts.select(
        *passthrough_cols,
        inline(concat(*starmap(build_windows, product(_TEMPLATE_VARIANTS, widths)))),
    )
    return windows.withColumn("key", xxhash64("template"))


def _aggregate_matches(matches: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Aggregate matching windows into occurrences, then into leaked items, then into one row per text.

    A window that is mostly slots would match any table of numbers or list of names. Unless it matches verbatim, it only
    counts within a consistent occurrence with at least half a window of literal tokens in total. Otherwise, the *firm*
    windows (verbatim, or at most half slots) are evaluated on their own.
    """
    is_verbatim = col("values") == col("item_values")
    is_firm = is_verbatim | (
        2 * size(F.filter("template", _is_slot)) <= size("template")
    )

    def is_consistent(slots_col: str) -> Column:
        return _count_slot_conflicts(col(slots_col)) <= threshold.max_conflicts * size(
            slots_col
        )

    def has_substitutions(slots_col: str) -> Column:
        return exists(slots_col, lambda slot: slot["theirs"] != slot["ours"])

    def align_token(word: Column, index: Column) -> Column:
        item_value = col("item_values")[index].alias("theirs")
        doc_value = col("values")[index].alias("ours")
        return struct(
            (col("item_position") + index).alias("place"),
            word.alias("word"),
            item_value,
            doc_value,
        )

    group_cols = ["digest", "item_id", "n_tokens"]
    offset = (col("position") - col("item_position")).alias("offset")
    matches = matches.withColumns({"is_verbatim": is_verbatim, "is_firm": is_firm})
    tokens = matches.select(
        *group_cols,
        offset,
        "is_verbatim",
        "is_firm",
        inline(transform("template", align_token)),
    )
    slot_binding = when(
        _is_slot(col("word")), struct("place", "word", "theirs", "ours")
    )
    # The size of each collected set is bounded by the item's token count.
    occurrences = tokens.groupBy(*group_cols, "offset").agg(
        collect_set("place").alias("places"),
        collect_set(when(col("is_verbatim"), col("place"))).alias("verbatim_places"),
        collect_set(when(col("is_firm"), col("place"))).alias("firm_places"),
        collect_set(when(~_is_slot(col("word")), col("place"))).alias("literal_places"),
        collect_set(slot_binding).alias("slots"),
        collect_set(when(col("is_firm"), slot_binding)).alias("firm_slots"),
    )
    has_enough_literals = 2 * size("literal_places") >= least(
        "n_tokens", lit(threshold.window)
    )
    accept_all = has_enough_literals & is_consistent("slots")
    accept_firm = is_consistent("firm_slots")
    is_changed = when(accept_all, has_substitutions("slots")).otherwise(
        accept_firm & has_substitutions("firm_slots")
    )
    accepted_positions = when(accept_all, col("places")).when(
        accept_firm, col("firm_places")
    )
    accepted_positions = accepted_positions.otherwise(col("verbatim_places"))
    covered = occurrences.select(
        *group_cols, is_changed.alias("is_changed"), accepted_positions.alias("places")
    )
    covered = covered.withColumn("place", explode("places")).groupBy(*group_cols)
    covered = covered.agg(
        size(collect_set("place")).alias("n_covered"),
        F.max("is_changed").alias("is_changed"),
    )
    coverage = col("n_covered") / col("n_tokens")
    leaked_items = covered.where(
        (col("n_covered") >= threshold.min_tokens) | (coverage >= threshold.min_share)
    )
    return leaked_items.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(coverage).alias("coverage"),
        F.max("is_changed").alias("reparameterised"),
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """Count conflicting item-to-document substitutions: one-to-many for any value, and many-to-one for names."""

    def count_distinct(bindings: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    bindings, lambda slot: xxhash64(*[slot[field] for field in fields])
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["word"] == NAME)
    n_one_to_many = count_distinct(slots, "theirs", "ours") - count_distinct(
        slots, "theirs"
    )
    return (
        n_one_to_many
        + count_distinct(name_slots, "theirs", "ours")
        - count_distinct(name_slots, "ours")
    )
