"""An additive scorecard model that assigns points to each feature value and sums them per row.

Features are target encoded, with each category's mean outcome shrunk towards the global mean to limit the influence
of rare categories. A generalised linear model then fits one weight per feature. The scorecard is stored as a table,
so it supports high-cardinality features such as the agent, and null or unseen values need no special handling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.operators.joins import skew_join
from policyloom.sources.scratch import Workspace
from policyloom.sources.tables import Table

# Constant feature shared by all rows. Its points are the model intercept.
BASELINE = "baseline"

# Nulls form their own category. The empty string is a safe sentinel because the sources never contain it.
MISSING = ""

# Just enough regularisation to ensure a unique solution when features are constant or collinear.
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class Scorecard:
    """A model that predicts `outcome` from the categorical feature columns `traits`, stored in `table`.

    If `is_binary` is set, the outcome is 0 or 1, points are log odds and scores are probabilities. `shrinkage` is
    the row count at which a category's mean and the global mean are weighted equally.
    """

    table: Table
    traits: Sequence[str]
    outcome: str
    is_binary: bool
    shrinkage: float = 20.0

    def fit(self, train_df: DataFrame) -> None:
        """Fit the scorecard on `train_df` and publish it with columns `trait`, `value`, `rows` and `points`."""
        train_df = self._with_text_traits(train_df).withColumn(
            "label", F.col(self.outcome).cast("double")
        )
        with Workspace(train_df.sparkSession) as workspace:
            category_stats = workspace.stage(
                train_df.withColumn(BASELINE, F.lit(MISSING))
                .unpivot("label", [BASELINE, *self.traits], "trait", "value")
                .groupBy("trait", "value")
                .agg(F.count("*").alias("rows"), F.sum("label").alias("total")),
                partition_by="trait",
            )
            points = self._learn_points(train_df, category_stats)
            self.table.publish(
                category_stats.select("trait", "value", "rows", points.alias("points")),
                replace=True,
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column using the stored scorecard. Unseen categories contribute zero points."""
        scorecard = self.table.read()
        baseline = scorecard.filter(F.col("trait") == BASELINE).first()
        points = [
            F.coalesce(f"{feature}_entry.points", F.lit(0.0)) for feature in self.traits
        ]
        total_points = sum(points, F.lit(baseline.points if baseline else 0.0))
        score = 1 / (1 + F.exp(-total_points)) if self.is_binary else total_points
        features_df = self._with_text_traits(df.withColumn("as_given", F.struct("*")))
        return self._with_entries(features_df, scorecard.drop("rows")).select(
            "as_given.*", score.alias("score")
        )

    def _learn_points(self, train_df: DataFrame, category_stats: DataFrame) -> Column:
        """Fit the feature weights and return a points column for `category_stats`: target encoding times weight."""
        totals = category_stats.filter(F.col("trait") == BASELINE).first()
        if totals is None:
            return F.lit(0.0)
        # A pseudocount of 0.5 per class keeps the log odds finite when all rows have the same label.
        global_mean = (
            (totals.total + 0.5) / (totals.rows + 1)
            if self.is_binary
            else totals.total / totals.rows
        )

        # Use leave-one-out encoding. Otherwise rare categories would leak each row's own label.
        encodings = [
            self._effect(
                F.col(f"{feature}_entry.total") - F.col("label"),
                F.col(f"{feature}_entry.rows") - 1,
                global_mean,
            )
            for feature in self.traits
        ]
        examples = (
            self._with_entries(train_df, category_stats)
            .select("label", F.array(*encodings).alias("effects"))
            .persist()
        )
        regression = GeneralizedLinearRegression(
            family="binomial" if self.is_binary else "gaussian", regParam=L2_PENALTY
        )
        try:
            model = regression.fit(
                examples.withColumn("features", array_to_vector("effects"))
            )
        finally:
            examples.unpersist()

        weights = F.map_from_arrays(
            F.lit(list(self.traits)), F.lit(model.coefficients.toArray().tolist())
        )
        points = weights[F.col("trait")] * self._effect(
            F.col("total"), F.col("rows"), global_mean
        )
        return F.when(F.col("trait") == BASELINE, model.intercept).otherwise(points)

    def _effect(
        self, label_sum: Column, row_count: Column, global_mean: float
    ) -> Column:
        smoothed_mean = (label_sum + self.shrinkage * global_mean) / (
            row_count + self.shrinkage
        )
        if self.is_binary:
            return F.log(smoothed_mean / (1 - smoothed_mean)) - math.log(
                global_mean / (1 - global_mean)
            )
        return smoothed_mean - global_mean

    def _with_text_traits(self, df: DataFrame) -> DataFrame:
        cast_df = df.withColumns(
            {feature: F.col(feature).cast("string") for feature in self.traits}
        )
        return cast_df.fillna(MISSING, list(self.traits))

    def _with_entries(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join each feature to `lookup_df`, adding the matching entry as a `<feature>_entry` struct column."""
        entry = F.struct(*lookup_df.drop("trait", "value").columns)
        for feature in self.traits:
            entries = (
                lookup_df.filter(F.col("trait") == feature)
                .select("value", entry)
                .toDF(feature, f"{feature}_entry")
            )
            df = skew_join(df, entries, feature)
        return df
