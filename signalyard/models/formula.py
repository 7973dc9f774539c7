"""Generalised linear models from R-style formulas such as ``price ~ size + district``."""

import re
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.models.training import require_non_empty
from signalyard.workspace import cached

SUMMARY_COLUMNS = (
    "term string, coefficient double, std_error double, statistic double, p_value double, "
    "residual_df bigint, deviance double"
)

# Smaller p-values are dominated by rounding error and are reported as 0.
MIN_P_VALUE = 1e-9

_COLUMN_PARAMS = {"featuresCol": "_terms", "labelCol": "_response"}
_HEX_ENCODED_PATTERN = re.compile(r"<([0-9A-F]*)!")


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _hex_encode_strings(df: DataFrame) -> DataFrame:
    """Hex-encode all string columns.

    Spark rejects the empty string as a category and breaks frequency ties in UTF-16 order. After
    encoding, every string is valid and ties are broken by code point. The ``!`` terminator sorts
    before all hex digits, so a prefix still sorts before any longer string.
    """
    encoded_cols = {
        name: F.concat(F.lit("<"), F.hex(name), F.lit("!"))
        for name in _string_columns(df)
    }
    return df.withColumns(encoded_cols)


def _constant_string_columns(df: DataFrame) -> list[str]:
    """Return the string columns with one distinct value. They add no term; Spark rejects them."""
    checks = [(F.min(name) == F.max(name)).alias(name) for name in _string_columns(df)]
    constant_flags = df.select(*checks).first().asDict() if checks else {}
    return [name for name, is_constant in constant_flags.items() if is_constant]


@dataclass(frozen=True)
class FormulaModel:
    """A fitted GLM. String columns are one-hot encoded, dropping the least frequent category."""

    design: RFormulaModel
    glm: GeneralizedLinearRegressionModel
    coefficients: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the expected response."""
        encoded_df = _hex_encode_strings(df.withColumn("_row", F.struct(*df.columns)))
        return self.glm.transform(self.design.transform(encoded_df)).select(
            "_row.*", "prediction"
        )

    def summary(self) -> list[tuple]:
        """Return one ``SUMMARY_COLUMNS`` row per term.

        Standard errors, test statistics and p-values are null if the estimates are not unique.
        """
        glm_summary = self.glm.summary
        try:
            p_values = [
                0.0 if p_value < MIN_P_VALUE else p_value
                for p_value in glm_summary.pValues
            ]
            *slope_stats, intercept_stats = zip(
                glm_summary.coefficientStandardErrors, glm_summary.tValues, p_values
            )
        except (IllegalArgumentException, UnsupportedOperationException):
            *slope_stats, intercept_stats = [(None, None, None)] * len(
                self.coefficients
            )
        model_stats = glm_summary.residualDegreeOfFreedom, glm_summary.deviance
        terms_with_stats = zip(
            self.coefficients.items(), [intercept_stats, *slope_stats]
        )
        return [(*term, *stats, *model_stats) for term, stats in terms_with_stats]


def drop_incomplete_rows(df: DataFrame, formula: str) -> DataFrame:
    """Drop rows with a null or NaN in any column the formula uses."""
    used_cols = set()
    for sign, term in re.findall(r"([-+~]?)([^-+~]+)", formula):
        names = df.columns if term.strip() == "." else re.findall(r"\w+", term)
        used_cols = (
            used_cols - set(names)
            if sign == "-" and len(names) == 1
            else used_cols | set(names)
        )
    return df.dropna(subset=[name for name in df.columns if name in used_cols])


def fit_formula(df: DataFrame, formula: str, family: str) -> FormulaModel:
    """Fit by unpenalised maximum likelihood with the family's default link; nulls are invalid."""
    encoded_df = _hex_encode_strings(df)
    reduced_formula = " - ".join([formula, *_constant_string_columns(df)])
    design = RFormula(formula=reduced_formula, **_COLUMN_PARAMS).fit(
        require_non_empty(encoded_df)
    )
    with cached(
        design.transform(encoded_df).select(*_COLUMN_PARAMS.values())
    ) as design_df:
        glm = GeneralizedLinearRegression(
            family=family, tol=1e-9, **_COLUMN_PARAMS
        ).fit(design_df)
        attribute_groups = (
            design_df.schema["_terms"].metadata["ml_attr"]["attrs"].values()
        )
    weights = glm.coefficients
    term_indices = {
        _HEX_ENCODED_PATTERN.sub(
            lambda match: bytes.fromhex(match[1]).decode(), term["name"]
        ): term["idx"]
        for group in attribute_groups
        for term in group
    }
    coefficients = {
        name: float(weights[term_indices[name]])
        for name in sorted(term_indices, key=term_indices.get)
    }
    return FormulaModel(design, glm, {"intercept": glm.intercept, **coefficients})
