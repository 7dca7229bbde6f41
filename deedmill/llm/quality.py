"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.llm.batches import list_array, text_slices
from deedmill.llm.crf import LinearChainCRF, fit_crf, fit_logistic, sigmoid
from deedmill.llm.fitted import read_arrays, write_arrays
from deedmill.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
)
from deedmill.llm.rows import bounded_sample, sanitize_utf8
from deedmill.workspace import stage

MIN_SCORE = 0.3

_LINE_PENALTY = 1.0
_CALIBRATION_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF and two calibration weights that map ``good_share`` to a probability."""

    chain: LinearChainCRF
    calibration: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be reused to score later crawls."""
        write_arrays(spark, path, calibration=self.calibration, **vars(self.chain))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        params = read_arrays(spark, path)
        return cls(
            LinearChainCRF(params["weights"], params["transitions"]),
            params["calibration"],
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``good_share`` and ``line_scores`` for the full text.

        ``line_scores`` holds the forward-backward probability that each non-blank line is good.
        ``good_share`` is their length-weighted mean. ``score`` is the probability that a document
        with that share is labelled good. The text is the only input; null or blank text has no
        lines and scores 0.
        """

        @F.arrow_udf("score double, good_share double, line_scores array<float>")
        def assess_udf(texts: pa.Array) -> pa.Array:
            batches = (
                extract_line_features(texts[part].to_pylist())
                for part in text_slices(texts)
            )
            return pa.concat_arrays([self._assess(lines) for lines in batches])

        return assess_udf(sanitize_utf8(text))

    def _assess(self, lines: LineFeatures) -> pa.StructArray:
        marginals = self.chain.marginals(lines.features, lines.counts)
        shares = _weighted_mean_marginals(lines, marginals)
        scores = sigmoid(self.calibration[0] + self.calibration[1] * shares) * (
            lines.counts > 0
        )
        return pa.StructArray.from_arrays(
            [scores, shares, list_array(lines.counts, marginals.astype(np.float32))],
            ["score", "good_share", "line_scores"],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Train a quality model from document-level ``labels`` (doc_id, quality 0 or 1).

    Training samples at most ``max_documents`` documents and ``max_lines`` lines in total. Lines
    inherit their document's label, except that lines in a bad document are labelled good if they
    resemble lines from good documents, such as a normal header above junk text.

    Null ids, null labels, ids with conflicting labels and blank texts are ignored. Duplicate rows
    count once. With no training data, every text with at least one line scores 0.5.
    """
    lines, is_good = _sample_training_lines(docs, labels, max_documents, max_lines)
    crf = fit_crf(
        lines.features, lines.counts, _infer_line_labels(lines, is_good), _LINE_PENALTY
    )
    shares = _weighted_mean_marginals(
        lines, crf.marginals(lines.features, lines.counts)
    )
    design_matrix = np.stack([np.ones_like(shares), shares], axis=1)
    return QualityModel(crf, fit_logistic(design_matrix, is_good, _CALIBRATION_PENALTY))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns.

    The filter depends only on the text, which is never truncated. Null and blank texts score 0,
    duplicate rows are kept or dropped together, and nulls in other columns have no effect. Empty
    input returns an empty DataFrame.
    """
    return docs.filter(model.assess("text")["score"] >= min_score)


def _sample_training_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Sample documents and collect their line features (computed on executors) and labels."""
    valid_labels = stage(
        labels.selectExpr("doc_id", "int(quality) AS quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", max_documents, valid_labels.count(), seed=0
    )

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        batches = (
            extract_line_features(texts[part].to_pylist())
            for part in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                list_array(
                    counts * (1 + FEATURE_COUNT), np.column_stack(line_arrays).ravel()
                )
                for counts, *line_arrays in batches
            ]
        )

    featurized = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("turn"),
            "quality",
            extract_features_udf(sanitize_utf8("text")).alias("numbers"),
        )
    )
    sample = (
        stage(featurized)
        .selectExpr("*", f"size(numbers) DIV {1 + FEATURE_COUNT} AS n_lines")
        .filter(F.col("n_lines").between(1, max_lines))
    )
    within_budget = (
        sample.select("turn", "n_lines")
        .distinct()
        .orderBy("turn")
        .limit(max_documents)
        .selectExpr("turn", "sum(n_lines) OVER (ORDER BY turn) AS so_far")
        .filter(F.col("so_far") <= max_lines)
    )
    train_df = sample.join(
        F.broadcast(within_budget), "turn", "left_semi"
    ).dropDuplicates(["turn"])
    table = train_df.toArrow().sort_by("turn")
    matrix = pc.list_flatten(table["numbers"]).to_numpy().reshape(-1, 1 + FEATURE_COUNT)
    lines = LineFeatures(
        table["n_lines"].to_numpy(), matrix[:, 0], matrix[:, 1:].copy()
    )
    return lines, table["quality"].to_numpy()


def _infer_line_labels(lines: LineFeatures, is_good: np.ndarray) -> np.ndarray:
    """Label a bad document's below-average lines as bad, or all its lines if there are none."""
    weak_labels = np.repeat(is_good, lines.counts)
    scores = sigmoid(
        lines.features @ fit_logistic(lines.features, weak_labels, _LINE_PENALTY)
    )
    is_low_score = scores < weak_labels.sum() / max(len(weak_labels), 1)
    doc_has_low_score = np.repeat(
        _sum_per_document(lines, is_low_score) > 0, lines.counts
    )
    return weak_labels | (doc_has_low_score & ~is_low_score)


def _weighted_mean_marginals(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    total_lengths = np.maximum(_sum_per_document(lines, lines.lengths), 1)
    return _sum_per_document(lines, marginals * lines.lengths) / total_lengths


def _sum_per_document(lines: LineFeatures, values: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(lines.counts)), lines.counts)
    return np.bincount(doc_indices, values, minlength=len(lines.counts))
