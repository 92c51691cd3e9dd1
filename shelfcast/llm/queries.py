"""Entry points that run each corpus operator on a directory of Parquet tables."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from shelfcast.llm.contamination import flag_contaminated_docs
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.jaccard import jaccard_components
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.lines import drop_repeated_lines
from shelfcast.llm.pieces import PieceCodec
from shelfcast.llm.pii import pseudonymise
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.sources.sizes import repartition_if_small

PSEUDONYM_KEY_SETTING = "spark.shelfcast.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse the pseudonyms it produces.
PUBLIC_DEMO_KEY = "shelfcast trial"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB reference query for ``near_duplicate_components``, without candidate filtering. Tests compare the two.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE tokens AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM tokens
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reachable(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles,
       (SELECT min(origin) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def is_held_out() -> Column:
    """Flag the 20% holdout split by a hash of ``doc_id``. These documents are used for evaluation, never training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


@lru_cache(maxsize=2)
def piece_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """Load and compile ``PIECE_MODEL_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceCodec.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    profiles = LanguageProfiles.fit(docs.where("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    docs = pseudonymise(
        read_documents(spark, data_dir),
        spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_DEMO_KEY),
    )
    return docs.select(
        "doc_id", "text", "pseudonyms", size("pseudonyms").alias("n_pseudonyms")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(read_documents(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that duplicate an earlier line in the corpus, allowing one edit per 16 characters."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_exact", "n_near"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model fitted on the training split's labels."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether they decode back to the original text."""
    encoded = piece_codec(tokenizer_dir).encode(read_documents(spark, data_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, either verbatim or with altered numbers, names and units."""
    return flag_contaminated_docs(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
