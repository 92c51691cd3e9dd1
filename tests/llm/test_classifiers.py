"""Held-out accuracy and edge cases of the URL, language and toxicity classifiers. URLs and insults are synthetic."""

import random
import re
import tracemalloc
from collections import Counter
from statistics import fmean
from string import ascii_lowercase

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shelfcast.llm.kernels.factorization import TrainingConfig
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.queries import document_languages, read_corpus_table, toxicity_scores
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.llm.urls import ALLOW, BLOCK, Rule, UrlFilter
from shelfcast.session import create_small_dataframe
from tests.llm.support import make_documents_df, random_text, add_conflicting_columns
from tests.support import collect_tuples

RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.test", "/"),
    Rule(BLOCK, "test", "/ab"),
]
# Maps each URL to its expected host, path, matched rule and verdict.
URLS = {
    "https://WWW.Example.org/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://casino.example.org/ES/": ("casino.example.org", "/ES/", "org/", ALLOW),
    "http://a.test/abc": ("a.test", "/abc", "test/ab", BLOCK),
    "http://casino.org?u=http://b/c": ("casino.org", "", None, BLOCK),
    "http://big-casinos.invalid/x": ("big-casinos.invalid", "/x", None, BLOCK),
    "http://city-LibrarÉ.invalid/x": ("city-librarÉ.invalid", "/x", None, ALLOW),
    "http://other.invalid/jackpot/": ("other.invalid", "/jackpot/", None, BLOCK),
    "http://library.invalid/"
    + "z" * 200_000: ("library.invalid", "/" + "z" * 200_000, None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_labelled_urls_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "url string, blocked int"), "label"
    )


def labels(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, toxic int"), "text"
    )


def test_url_filter_uses_longest_matching_rule_and_falls_back_to_model(spark):
    templates = {"{}-casino.invalid/a": 1, "{}.invalid/jackpot": 1}
    templates |= {"{}-library.invalid/a": 0, "{}.invalid/news": 0, "{}.invalid": 0}
    examples = [
        (f"http://{template.format(name)}", templates[template])
        for template in templates
        for name in random_text(8, 0).split()
    ]
    # A session that has used an Observation cannot be serialised, so the model must not reference it.
    spark.range(1).observe(Observation(), count("*")).collect()
    url_filter = UrlFilter.fit(
        make_labelled_urls_df(
            spark, [*examples, (None, 0), ("http://x", None)]
        ).coalesce(1)
    )
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, zip([*URLS] * 2), "url string"),
        "host",
        "rule",
        "probability",
        "page",
    )
    classified_df = url_filter.judge(pages_df, RULES)
    assert (
        collect_tuples(classified_df.select("host", "path", "rule", "verdict"))
        == [*URLS.values()] * 2
    )
    assert (
        classified_df.first().probability == "mine"
        and url_filter.judge(pages_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("examples, verdict", [([], ALLOW), ([("http://a", 1)], BLOCK)])
def test_url_filter_handles_empty_or_single_class_training_data(
    spark, examples, verdict
):
    classified_df = UrlFilter.fit(make_labelled_urls_df(spark, examples)).judge(
        create_small_dataframe(spark, [["http://b/"]], "url string")
    )
    assert classified_df.first().verdict == verdict


def test_language_accuracy_on_held_out_data(spark, data_root):
    held_out_df = document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    rows = held_out_df.join(
        read_corpus_table(spark, f"{data_root}/sf0.01", "documents"), "doc_id"
    ).collect()
    assert len(rows) > 100 and fmean(row.lang == row.lang_pred for row in rows) >= 0.98
    assert all(0 < row.score < 1 for row in rows)


def test_language_score_uses_out_of_place_distance(spark):
    def rank_letters(text):
        return {
            letter: rank
            for rank, (letter, _) in enumerate(
                Counter(re.findall(r"\w", text)).most_common(3)
            )
        }

    examples = [
        ("x", "aaaa bbb"),
        ("x", "cc d"),
        ("y", "ddd cc b"),
        (None, "e" * 99),
        ("y", None),
    ]
    profiles = LanguageProfiles.fit(
        create_small_dataframe(spark, examples, "lang string, text string"),
        3,
        longest_gram=1,
    )
    ranks_by_lang = {"x": rank_letters("aaaabbbccd"), "y": rank_letters("dddccb")}
    for row in profiles.identify(
        make_documents_df(spark, ["aab", "ccc dd a", "bbbb ddd aa c", "e"])
    ).collect():
        doc_ranks = rank_letters(row.text)
        distances = {
            lang: sum(
                abs(lang_ranks[letter] - rank) if letter in lang_ranks else 3
                for letter, rank in doc_ranks.items()
            )
            for lang, lang_ranks in ranks_by_lang.items()
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - distances[row.lang_pred] / (3 * len(doc_ranks))
        )


def test_language_identification_handles_edge_cases(spark):
    train_df = create_small_dataframe(
        spark,
        [("en", "the other thing"), ("el", "το άλλο πράγμα")],
        "lang string, text string",
    )
    texts = [
        None,
        "",
        "12 + 3 ́",
        "ΆΛΛΟ",
        "the " * 1000 + "το άλλο " * 100_000,
        "thing",
        "thing",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "lang_pred", "lang"
    )
    profiles = LanguageProfiles.fit(train_df)
    rows = profiles.identify(docs_df).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["el"] * 2 + [
        "en"
    ] * 2 and rows[0].score == 0
    assert profiles.identify(docs_df.limit(0)).isEmpty()
    assert (
        profiles.identify(spark.sql("SELECT string(X'746865FF') AS text"))
        .first()
        .lang_pred
        == "en"
    )
    untrained = LanguageProfiles.fit(train_df.limit(0))
    assert set(untrained.identify(docs_df).select("lang_pred", "score").collect()) == {
        ("und", 0)
    }


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, data_root):
    held_out_df = toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out")
    rows = held_out_df.join(
        read_corpus_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    ).collect()
    assert fmean(row.predicted for row in rows if row.toxic) >= 0.8
    assert fmean(row.predicted for row in rows if not row.toxic) <= 0.01


def test_toxicity_model_learns_pairwise_term_interactions(spark):
    # Each word appears equally often in toxic and non-toxic texts, so a linear model cannot separate them.
    pairs = {
        "blargs stink": 1,
        "cheeses stink": 0,
        "blargs mature": 0,
        "cheeses mature": 1,
    }
    rng = random.Random(0)
    filler = random_text(40, "filler").split()
    examples = [
        (" ".join([pair, *rng.sample(filler, 6)]), toxic)
        for pair, toxic in [*pairs.items()] * 150
    ]
    docs_df = make_documents_df(spark, [text for text, _ in examples])
    model = ToxicityModel.fit(
        docs_df, labels(spark, enumerate(toxic for _, toxic in examples[:500]))
    )
    assert [row.predicted for row in model.score(docs_df).collect()[500:]] == [
        toxic for _, toxic in examples[500:]
    ]


def test_toxicity_model_separates_unseen_insult_variants_from_words_with_similar_prefix(
    spark,
):
    stems = ["blargo", "blargi"] * 60
    docs_df = make_documents_df(
        spark, [stem + random_text(7, seed) for seed, stem in enumerate(stems)]
    )
    toxic = [int(stem == "blargo") for stem in stems]
    model = ToxicityModel.fit(docs_df, labels(spark, enumerate(toxic[:100])))
    assert [row.predicted for row in model.score(docs_df).collect()[100:]] == toxic[
        100:
    ]


def test_toxicity_model_learns_every_insult_in_large_vocabulary(spark):
    # Both vocabularies are synthetic.
    rng = random.Random(0)
    harmless, insults = (
        ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1200)]
        for _ in range(2)
    )
    examples = [
        (word + mark, int(index >= 1200))
        for index, word in enumerate(harmless + insults)
        for mark in ".!?"
    ]
    docs_df = make_documents_df(spark, [text for text, _ in examples])
    model = ToxicityModel.fit(
        docs_df, labels(spark, enumerate(toxic for _, toxic in examples))
    )
    rows = model.score(make_documents_df(spark, ["", *harmless, *insults])).collect()
    assert [row.predicted for row in rows[1:]] == [0] * 1200 + [1] * 1200
    assert all(row.score > rows[0].score for row in rows[-1200:])


def test_peak_driver_memory_does_not_grow_with_training_set_size(spark):
    # The vocabulary and labels are synthetic.
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2000)]
    docs_df = make_documents_df(
        spark, [" ".join(rng.sample(words, 250)) for _ in range(4000)]
    )
    peak_bytes = []
    for n_examples in (400, 4000):
        labels_df = labels(
            spark, [(doc_id, doc_id % 2) for doc_id in range(n_examples)]
        )
        tracemalloc.start()
        try:
            ToxicityModel.fit(docs_df, labels_df, training=TrainingConfig(steps=2))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.15 * peak_bytes[0]


def test_toxicity_model_handles_edge_cases(spark):
    texts = [
        random_text(9, seed) + " nincompoop" * (seed % 3 == 0) for seed in range(90)
    ]
    label_rows = [
        *((seed, int(seed % 3 == 0)) for seed in range(90)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (90, 0),
    ]
    train_df = add_conflicting_columns(
        make_documents_df(spark, [*texts, None, (1, texts[1])]), "toxic"
    )
    model = ToxicityModel.fit(
        train_df, labels(spark, label_rows), max_examples_per_class=25
    )
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [None, "", "Nincompoop!", "Nincompoop!", "zzz " * 200_000 + "nincompoop"],
        )
    )
    rows = model.score(docs_df).collect()
    assert [row.predicted for row in rows] == [0, 0, 1, 1, 1] and 0 < rows[
        0
    ].score == rows[1].score
    assert model.score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("known, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_toxicity_score_is_constant_with_empty_or_single_class_training_data(
    spark, known, predicted
):
    docs_df = make_documents_df(spark, ["a", "b"])
    scored_df = ToxicityModel.fit(docs_df, labels(spark, known)).score(docs_df)
    assert scored_df.agg(count_distinct("score"), F.max("predicted")).first() == (
        1,
        predicted,
    )
