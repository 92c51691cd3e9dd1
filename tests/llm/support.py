"""Synthetic test corpora and naive reference implementations of the operators."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from shelfcast.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "salt",
    "key",
    "item",
    "size",
    "digest",
    "score",
    "position",
    "values",
    "row",
    "features",
    "a.b",
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (ID, text) pairs, or from plain texts using their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id bigint, text string")


def add_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]}
    )


def random_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 9))) for _ in range(n_words)
    )


def mutate_text(text, n_changes, rng):
    words = text.split(" ")
    for _ in range(n_changes):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["and", "or", "the"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_corpus_with_duplicates():
    """Build a corpus for deduplication tests.

    It contains unrelated texts with a shared boilerplate line, exact and near duplicates, a transitive
    chain of near duplicates, a pair exactly at the similarity threshold, and edge cases.
    """
    rng = random.Random(1)
    boilerplate = random_text(12, "common")
    long_text = random_text(30_000, "long")
    chain_words = random_text(200, "chain").split()
    threshold_words = random_text(12, "tie").split()
    texts = [
        f"{boilerplate}\n{random_text(rng.randint(1, 60), seed)}" for seed in range(60)
    ]
    texts += [random_text(40, "copied")] * 90
    texts += [
        mutate_text(random_text(80, "edited"), rng.randint(0, 4), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 5)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:10]),
        " ".join(threshold_words[3:]),
    ]
    texts += [
        long_text,
        mutate_text(long_text, 100, rng),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "la " * 50,
    ]
    rng.shuffle(texts)
    return [(7 * index - 100, text) for index, text in enumerate(texts)]


def shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width=5, threshold_percent=75):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (left, right)
        for left, right in combinations(sets, 2)
        if is_similar(sets[left], sets[right])
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
