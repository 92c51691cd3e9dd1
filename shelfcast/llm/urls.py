"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of the host and path."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from shelfcast.llm.frames import as_text
from shelfcast.sources.scratch import scratch_folder

NGRAM_LENGTHS = (3, 4, 5)
ALLOW, BLOCK = "allow", "block"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if no ``://``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?``, ``#`` or the end; empty if no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """A URL classifier. Falls back to the constant ``blocked_share`` if either class is missing from training."""

    model: PipelineModel | None
    blocked_share: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_features: int = 1 << 16,
        regularisation: float = 1e-4,
    ) -> UrlFilter:
        """Train on all rows of ``url`` and the label ``blocked`` (true or 1). Rows with a null label are ignored."""
        url = as_text("url")
        label = col("blocked").cast("boolean").cast("double")
        train_df = examples.select(
            _char_ngrams(extract_host(url), extract_path(url)).alias("grams"),
            label.alias("label"),
        )
        train_df = train_df.where("label IS NOT NULL")
        blocked_share = train_df.agg(avg("label")).first()[0] or 0.0
        if blocked_share in (0.0, 1.0):
            return cls(None, blocked_share)
        stages = [
            HashingTF(
                inputCol="grams",
                outputCol="hashed",
                numFeatures=n_features,
                binary=True,
            ),
            Normalizer(inputCol="hashed", outputCol="features"),
            LogisticRegression(
                regParam=regularisation, standardization=False, maxIter=40, tol=1e-3
            ),
        ]
        *feature_stages, lr_model = Pipeline(stages=stages).fit(train_df).stages
        # Save and reload to drop the training summary: it references the session, which is not always serialisable.
        lr_model.save(model_path := scratch_folder(train_df.sparkSession, "url-model"))
        return cls(
            PipelineModel([*feature_stages, LogisticRegressionModel.load(model_path)]),
            blocked_share,
        )

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url`` without a shuffle.

        The matching rule with the longest name takes precedence, and block rules win ties. If no rule matches,
        ``rule`` is null and the URL is blocked when its probability is at least 0.5. A null or empty URL has an empty
        host and path, and long URLs are not truncated. Rows are classified independently, including duplicates, so
        empty input gives empty output. Existing columns with the same names are overwritten.
        """
        parsed = pages.withColumns(
            {"host": extract_host(as_text("url")), "path": extract_path(as_text("url"))}
        )
        # Nest the input columns in a struct to avoid name collisions with the model's output columns.
        df = parsed.select(
            struct("*").alias("page"),
            _char_ngrams(col("host"), col("path")).alias("grams"),
        )
        if self.model is None:
            df = df.withColumn("risk", lit(self.blocked_share))
        else:
            df = self.model.transform(df).withColumn(
                "risk", vector_to_array(col("probability"))[1]
            )
        rule_matches = [
            when(
                rule.fits(col("page.host"), col("page.path")),
                array(lit(rule.name), lit(rule.verdict)),
            )
            for rule in sorted(
                rules,
                key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
            )
        ]
        predicted = when(col("risk") >= 0.5, BLOCK).otherwise(ALLOW)
        decision = coalesce(*rule_matches, array(lit(None), predicted))
        page = (
            col("page").withField("rule", decision[0]).withField("verdict", decision[1])
        )
        return df.select(
            page.withField("block_probability", col("risk")).alias("page")
        ).select("page.*")


def _char_ngrams(host: Column, path: Column) -> Column:
    """Return character n-grams, prefixed so that host and path n-grams are separate features."""

    def prefixed_ngrams(text: Column, prefix: str) -> Column:
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in NGRAM_LENGTHS
        ]
        return transform(concat(*ngrams), lambda ngram: concat(lit(prefix), ngram))

    # Treat dots, hyphens and both ends of the host as word boundaries.
    normalised_host = translate(concat(lit("."), host, lit(".")), "-", ".")
    return concat(
        prefixed_ngrams(normalised_host, "h"), prefixed_ngrams(lower(path), "p")
    )
