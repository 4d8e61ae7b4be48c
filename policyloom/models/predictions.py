"""Scorecards for lead conversion, lapse risk and income.

Each model is trained only on rows before a cut-off date, with later rows held out for out-of-time validation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import inforce_totals, issue_dates
from policyloom.functions.columns import flag
from policyloom.functions.dates import parse_ymd
from policyloom.models.scorecard import Scorecard
from policyloom.operators.joins import semi_join, skew_join
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise
from policyloom.sources.tables import Table

AGE_BAND_YEARS = 5


def lead_conversion_scores(
    sources: Sources, model_dir: str, cut_off: date = date(2021, 1, 1)
) -> DataFrame:
    """Predict each lead's conversion probability from its campaign, partner, referrer, branch and creation time."""
    origin_cols = ("src_id", "x_channel_partner", "x_lg_id", "x_branch_code")
    leads = sources["leads"]
    earliest_record = F.expr(
        f"min(struct(created IS NULL, created, {', '.join(origin_cols)})) AS lead"
    )
    converted_leads = semi_join(
        leads, sources["policies"].selectExpr("chdrnum AS x_proposal_num")
    )
    examples = (
        leads.groupBy("row_id")
        .agg(earliest_record)
        .join(
            converted_leads.groupBy("row_id").agg(F.lit(1).alias("converted")),
            "row_id",
            "left",
        )
        .selectExpr(
            "row_id",
            "nvl(converted, 0) AS converted",
            f"nvl(date(lead.created) >= DATE '{cut_off}', true) AS held_out",
            *(f"lead.{column}" for column in origin_cols),
            "hour(lead.created) AS hour",
            "dayofweek(lead.created) AS weekday",
        )
    )
    model = Scorecard(
        _get_scorecard_table(sources, model_dir),
        (*origin_cols, "hour", "weekday"),
        "converted",
        is_binary=True,
    )
    return _fit_and_score(
        model, examples, "NOT held_out", "row_id", "converted", "held_out", "score"
    )


def lapse_risk_scores(
    sources: Sources, model_dir: str, cut_off: date = date(2020, 1, 1)
) -> DataFrame:
    """Predict each issued policy's lapse probability from its billing, product, agent, premium and owner's age.

    The paid-to date is excluded to avoid target leakage: it reflects the lapse after the fact.
    """
    policy_cols = ("billfreq", "billchnl", "cnttype", "agntnum")
    policies = (
        sources["policies"]
        .groupBy("chdrnum")
        .agg(
            F.max(flag(F.col("statcode") == rules.LAPSED)).alias("lapsed"),
            *(F.max(column).alias(column) for column in (*policy_cols, "cownnum")),
        )
        .join(issue_dates(sources), "chdrnum")
        .join(inforce_totals(sources, "instprem"), "chdrnum", "left")
    )
    owners = _demographics(sources).withColumnRenamed("clntnum", "cownnum")
    examples = skew_join(policies, owners, "cownnum").select(
        "chdrnum",
        "lapsed",
        (F.col("issue_date") >= cut_off).alias("held_out"),
        *policy_cols,
        F.expr("floor(log2(instprem)) AS premium_band"),
        _age_band("issue_date"),
    )
    model = Scorecard(
        _get_scorecard_table(sources, model_dir),
        (*policy_cols, "premium_band", "age_band"),
        "lapsed",
        is_binary=True,
    )
    return _fit_and_score(
        model, examples, "NOT held_out", "chdrnum", "lapsed", "held_out", "score"
    )


def income_estimates(
    sources: Sources, model_dir: str, cut_off: date = date(2021, 1, 1)
) -> DataFrame:
    """Estimate annual income for each client with a declaration, for imputing zero or missing values.

    The target is the log of the latest declared income, so every estimate is positive.
    """
    # Aggregate separately to avoid target leakage: on a timestamp tie, income must not decide which features are used.
    latest_income = F.expr(
        "max(struct(datime IS NULL, datime, zyearinc01)).zyearinc01 AS income"
    )
    latest_features = F.expr(
        "max(struct(datime IS NULL, datime, occpcode, zqlfctn)) AS newest"
    )
    split = (
        F.when(F.isnull("declared"), "impute")
        .when(F.to_date("datime") < cut_off, "train")
        .otherwise("test")
    )
    feature_cols = ("occpcode", "zqlfctn", "cltsex", "marryd")
    examples = (
        sources["income"]
        .groupBy("clntnum")
        .agg(latest_income, latest_features)
        .selectExpr("clntnum", "newest.*", "if(income > 0, income, NULL) AS declared")
        .join(_demographics(sources), "clntnum", "left")
        .select(
            "clntnum",
            "declared",
            split.alias("split_name"),
            *feature_cols,
            _age_band(F.lit(cut_off)),
        )
        .withColumn("log_income", F.log("declared"))
    )
    model = Scorecard(
        _get_scorecard_table(sources, model_dir),
        (*feature_cols, "age_band"),
        "log_income",
        is_binary=False,
        shrinkage=3,
    )
    output_exprs = ("clntnum", "declared", "split_name", "exp(score) AS estimate")
    return _fit_and_score(model, examples, "split_name = 'train'", *output_exprs)


def _get_scorecard_table(sources: Sources, model_dir: str) -> Table:
    """Return the scorecard table, partitioned by `trait` so Spark can tell which lookups are small enough to broadcast."""
    return Table(sources.spark, model_dir, partition_by="trait")


def _fit_and_score(
    model: Scorecard, examples: DataFrame, train_filter: str, *output_exprs: str
) -> DataFrame:
    with Workspace(examples.sparkSession) as workspace:
        examples = workspace.stage(examples)
        model.fit(examples.filter(train_filter))
        return materialise(model.score(examples).selectExpr(*output_exprs))


def _demographics(sources: Sources) -> DataFrame:
    clients = sources["client"].withColumn("born_on", parse_ymd("cltdob"))
    return clients.groupBy("clntnum").agg(
        *(F.min(c).alias(c) for c in ("born_on", "cltsex", "marryd"))
    )


def _age_band(as_of_date: Column | str) -> Column:
    return (
        F.floor(F.datediff(as_of_date, "born_on") / (365.25 * AGE_BAND_YEARS))
        * AGE_BAND_YEARS
    ).alias("age_band")
