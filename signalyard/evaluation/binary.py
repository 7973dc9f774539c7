"""Binary classification metrics at every score threshold."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import safe_divide
from signalyard.operators.ordering import running_sums
from signalyard.workspace import materialize_with_metrics

F_SCORE_BETAS = {"f_one": 1.0, "f_half": 0.5}


@dataclass(frozen=True)
class ThresholdCurves:
    """ROC and precision-recall curves with one threshold per distinct score.

    Rows scoring at or above a threshold are predicted positive.
    """

    points: DataFrame
    area_roc: float
    area_pr: float
    best_threshold: float | None

    def with_summary(self) -> DataFrame:
        """Return the curve points with both AUCs and ``is_best``, which flags the highest F1."""
        return self.points.withColumns(
            {
                "area_roc": F.lit(self.area_roc),
                "area_pr": F.lit(self.area_pr),
                "is_best": F.col("threshold") == F.lit(self.best_threshold),
            }
        )

    def roc_outline(self, num_bins: int = 20) -> list[tuple[float, float]]:
        """Downsample the ROC curve for reporting, keeping the last point in each FPR bin."""
        fpr_bin = F.ceil(F.col("false_positive_rate") * num_bins)
        last_point = F.max(F.struct("false_positive_rate", "recall"))
        return sorted(
            tuple(point)
            for _, point in self.points.groupBy(fpr_bin).agg(last_point).collect()
        )


def compute_threshold_curves(
    predictions: DataFrame,
    score: str,
    label: str,
    extra_betas: Mapping[str, float] | None = None,
) -> ThresholdCurves:
    """Compute precision, recall, false positive rate and F-scores for 0/1 labels, without binning.

    ``extra_betas`` maps additional F-score column names to their beta. Division by zero yields 0.
    """
    counts = predictions.groupBy((F.col(score) + 0.0).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("ones"),
        F.count_if(F.col(label) == 0).alias("zeros"),
    )
    cumulative, totals = running_sums(
        counts, [F.desc("threshold")], hits="ones", alarms="zeros"
    )
    positives = F.lit(totals["hits"])
    negatives = F.lit(totals["alarms"])
    tp = F.col("hits")
    predicted_pos = F.col("hits") + F.col("alarms")

    def f_score(beta: float) -> Column:
        return (1 + beta**2) * tp / (beta**2 * positives + predicted_pos)

    # Derive the previous point from each row's own counts, so the trapezoidal rule needs no lag().
    prev_tp = tp - F.col("ones")
    prev_predicted_pos = predicted_pos - F.expr("ones + zeros")
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_predicted_pos), F.lit(1.0))
    points, metrics = materialize_with_metrics(
        cumulative.select(
            "threshold",
            (tp / predicted_pos).alias("precision"),
            safe_divide(tp, positives).alias("recall"),
            safe_divide("alarms", negatives).alias("false_positive_rate"),
            *(
                f_score(beta).alias(name)
                for name, beta in {**F_SCORE_BETAS, **(extra_betas or {})}.items()
            ),
            (
                safe_divide("zeros", negatives)
                * safe_divide(tp + prev_tp, positives)
                / 2
            ).alias("_roc"),
            (
                safe_divide("ones", positives)
                * (tp / predicted_pos + prev_precision)
                / 2
            ).alias("_pr"),
        ),
        roc=F.sum("_roc"),
        pr=F.sum("_pr"),
        best=F.max_by("threshold", F.struct("f_one", "threshold")),
    )
    only_positives = totals["hits"] and not totals["alarms"]
    area_roc = 1.0 if only_positives else metrics["roc"] or 0.0
    return ThresholdCurves(
        points.drop("_roc", "_pr"), area_roc, metrics["pr"] or 0.0, metrics["best"]
    )
