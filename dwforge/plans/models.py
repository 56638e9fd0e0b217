"""Models learnt from order history.

``demand_forecast_model``: monthly units per product for the next year. Candidate forecasters
(same month last year, mean of the same month over recent years, recent level times seasonal
index, and blends) are scored on the last full training year, trained on the years before it; the
candidate with the smallest absolute error is refitted on all training years. Everything is a
grouped aggregation over (product, year, month) units.

``return_risk_model``: probability that an order line is returned. Product, order method and
quantity-band return rates are smoothed towards the overall rate and combined by an MLlib
logistic regression trained on the lines before the scoring year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.money import discount
from dwforge.plans.base import dated_lines
from dwforge.session import checkpoint_dir
from dwforge.sources.tables import read_table


def _monthly_units(spark: SparkSession, src: str) -> DataFrame:
    return dated_lines(spark, src).where(F.col("QUANTITY") > 0).groupBy(
        "PRODUCT_NUMBER", F.col("ORDER_YEAR").alias("Y"), F.col("ORDER_MONTH").alias("M")).agg(
        F.sum("QUANTITY").cast("double").alias("U"))


def _candidates(units: DataFrame, products: DataFrame, target_year: int) -> DataFrame:
    """Predictions of every candidate for each (product, month) of ``target_year`` from the years
    before it. Columns: PRODUCT_NUMBER, M, one column per candidate."""
    hist = units.where(F.col("Y") < target_year)
    base = products.select("PRODUCT_NUMBER", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("M"))
    last = hist.where(F.col("Y") == target_year - 1).select("PRODUCT_NUMBER", "M", F.col("U").alias("_last"))
    recent = hist.where(F.col("Y") >= target_year - 3)
    same_month = recent.groupBy("PRODUCT_NUMBER", "M").agg((F.sum("U") / 3.0).alias("_mean3"))
    level = hist.where(F.col("Y") == target_year - 1).groupBy("PRODUCT_NUMBER").agg((F.sum("U") / 12.0).alias("_level"))
    season_tot = recent.groupBy("PRODUCT_NUMBER").agg((F.sum("U") / 36.0).alias("_avg36"))
    j = (base.join(last, ["PRODUCT_NUMBER", "M"], "left").join(same_month, ["PRODUCT_NUMBER", "M"], "left")
         .join(level, "PRODUCT_NUMBER", "left").join(season_tot, "PRODUCT_NUMBER", "left"))
    z = F.lit(0.0)
    last_c = F.coalesce("_last", z)
    mean3 = F.coalesce("_mean3", z)
    idx = F.when(F.col("_avg36") > 0, F.coalesce("_mean3", z) / F.col("_avg36")).otherwise(F.lit(1.0))
    seasonal = F.coalesce(F.col("_level"), z) * idx
    return j.select("PRODUCT_NUMBER", "M", last_c.alias("c_last_year"), mean3.alias("c_mean3"),
                    seasonal.alias("c_seasonal"), ((last_c + mean3) / 2).alias("c_blend"),
                    ((mean3 + seasonal) / 2).alias("c_blend2"))


CANDIDATES = ["c_last_year", "c_mean3", "c_seasonal", "c_blend", "c_blend2"]


def demand_forecast_model(spark: SparkSession, src: str, train_until: int = 2023) -> DataFrame:
    """Predicted monthly units of every product for the year after ``train_until``."""
    checkpoint_dir(spark)
    units = _monthly_units(spark, src).checkpoint()  # read by every candidate
    products = read_table(spark, src, "product").select("PRODUCT_NUMBER").where(F.col("PRODUCT_NUMBER").isNotNull()).distinct()
    val = _candidates(units, products, train_until)
    actual = units.where(F.col("Y") == train_until).select("PRODUCT_NUMBER", "M", F.col("U").alias("_a"))
    scored = val.join(actual, ["PRODUCT_NUMBER", "M"], "left").fillna(0.0, ["_a"])
    errors = scored.agg(*[F.sum(F.abs(F.col(c) - F.col("_a"))).alias(c) for c in CANDIDATES]).first().asDict()
    best = min(CANDIDATES, key=lambda c: (errors[c], CANDIDATES.index(c)))
    pred = _candidates(units, products, train_until + 1)
    return pred.select("PRODUCT_NUMBER", F.col("M").alias("MONTH"),
                       F.greatest(F.col(best), F.lit(0.0)).cast("double").alias("PREDICTED_UNITS"))


def _line_features(spark: SparkSession, src: str) -> DataFrame:
    lines = dated_lines(spark, src, ["ORDER_METHOD_CODE"])
    returned = read_table(spark, src, "returned_item").where(F.col("ORDER_DETAIL_CODE").isNotNull()).select(
        "ORDER_DETAIL_CODE").distinct().withColumn("LABEL", F.lit(1.0))
    q = F.coalesce(F.col("QUANTITY"), F.lit(0))
    qband = F.when(q <= 0, 0).when(q <= 5, 1).when(q <= 20, 2).when(q <= 50, 3).otherwise(4)
    return lines.join(returned, "ORDER_DETAIL_CODE", "left").select(
        "ORDER_DETAIL_CODE", "ORDER_DATE", F.coalesce("PRODUCT_NUMBER", F.lit(-1)).alias("P"),
        F.coalesce("ORDER_METHOD_CODE", F.lit(-1)).alias("OM"), qband.alias("QB"),
        F.coalesce(discount().cast("double"), F.lit(0.0)).alias("DISC"), F.coalesce("LABEL", F.lit(0.0)).alias("LABEL"))


def _smoothed_rate(train: DataFrame, col: str, prior: float, weight: float = 200.0) -> DataFrame:
    g = train.groupBy(col).agg(F.sum("LABEL").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    return g.select(col, ((F.col("_pos") + prior * weight) / (F.col("_n") + weight)).alias(f"R_{col}"))


def _logit(c: str) -> F.Column:
    return F.log(F.col(c) / (1 - F.col(c)))


def _fit_and_score(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit smoothed rate encodings and the logistic regression on ``train``; return ``score`` with
    P, the predicted return probability."""
    prior = train.agg(F.avg("LABEL")).first()[0] or 0.0

    def encode(df: DataFrame) -> DataFrame:
        out = df
        for c in ["P", "OM", "QB"]:
            out = out.join(_smoothed_rate(train, c, prior), c, "left").fillna(prior, [f"R_{c}"])
        return out.select("ORDER_DETAIL_CODE", "LABEL", _logit("R_P").alias("LP"), _logit("R_OM").alias("LOM"),
                          _logit("R_QB").alias("LQB"), "DISC")

    assembler = VectorAssembler(inputCols=["LP", "LOM", "LQB", "DISC"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="LABEL", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[assembler, lr]).fit(encode(train))
    scored = model.transform(encode(score))
    p = vector_to_array("probability")[1]
    return scored.select("ORDER_DETAIL_CODE", "LABEL", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("P"))


def _year_window(df: DataFrame, year: int) -> DataFrame:
    return df.where((F.col("ORDER_DATE") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                    & (F.col("ORDER_DATE") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))


def return_risk_model(spark: SparkSession, src: str, score_year: int = 2024) -> DataFrame:
    """Return probability of every line dated in ``score_year``, trained on earlier lines.

    The features of all lines are written once, as the rates, the fit and the scores each read them."""
    checkpoint_dir(spark)
    feats = _line_features(spark, src).checkpoint()
    train = feats.where(F.col("ORDER_DATE") < F.make_date(F.lit(score_year), F.lit(1), F.lit(1)))
    return _fit_and_score(train, _year_window(feats, score_year)).select("ORDER_DETAIL_CODE", F.col("P").alias("RETURN_PROBABILITY"))
