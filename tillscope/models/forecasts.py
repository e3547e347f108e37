"""90-day forecasts of customer lapse (churn) risk and spend.

Each model is a Spark ML pipeline that takes the output of `features.build_customer_features`, so a
saved model includes its own feature preprocessing.
"""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dayofyear, expr, log, try_divide

from tillscope.functions.dates import moment_literal
from tillscope.models.features import (
    FORECAST_HORIZON,
    build_customer_features,
    get_latest_sale_time,
    build_training_set,
)
from tillscope.operators.grouping import aggregate_by_key
from tillscope.operators.rfm import customer_totals, with_recency
from tillscope.operators.segments import aggregate_by_segment, score_and_segment
from tillscope.session import run_concurrently
from tillscope.sources.scratch import kept_in_memory, materialize
from tillscope.sources.tables import require_path

# A customer with more invoices than this is modelled as several typical customers (`accounts`), so
# the forecast scales linearly with size instead of extrapolating far beyond the training data.
ORDINARY_INVOICES = 30

PREDICTORS = {
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_frequency": "ln(frequency / accounts)",
    "log_quarter_invoices": "log1p(quarter_invoices / accounts)",
    "log_year_invoices": "log1p(year_invoices / accounts)",
    "log_missed_orders": "log1p(recency_days * frequency / (tenure_days - recency_days + 90))",
    "log_mean_invoice": "log1p(monetary / frequency)",
    "log_typical_invoice": "mean_log_invoice",
}
_RIDGE_PENALTY = 1e-3
# Spend is calibrated in bands of 0, 1-2, 3-6, 7-14, 15-30 and 31+ invoices in the last quarter. A
# band's correction gets a credibility weight of 0.5 when it has `_HALF_TRUST_ROWS` examples.
_BANDS, _HALF_TRUST_ROWS = 6, 30
_FREQUENCY_BAND_SQL = f"least(length(bin(quarter_invoices + 1)), {_BANDS}) - 1"

FitFunction = Callable[[DataFrame], PipelineModel]


def _make_sql_transformer(**expressions: str) -> Transformer:
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _build_seasonal_ratio_sql(
    predictions: DataFrame, numerator: str, denominator: str
) -> str:
    """Build a SQL expression for the ratio of two training sums, seasonally weighted for `as_of`.

    Each training window is weighted by its day-of-year overlap with the forecast horizon. Days not
    covered by any window fall back to the ratio over all windows.
    """
    sums = predictions.groupBy(dayofyear("as_of")).agg(
        F.sum(expr(numerator).cast("double")), F.sum(expr(denominator))
    )
    seasons = [
        (day, numer, denom) for day, numer, denom in sorted(sums.collect()) if denom > 0
    ]
    if not seasons:
        return "0D"
    overall_ratio = sum(numer for _, numer, _ in seasons) / sum(
        denom for _, _, denom in seasons
    )
    day_distances = [
        f"abs(pmod(dayofyear(as_of) - {day} + 182, 365) - 182)" for day, _, _ in seasons
    ]
    overlaps = [
        f"greatest(1 - {distance} / {FORECAST_HORIZON.days}, 0)"
        for distance in day_distances
    ]
    weighted_deviations = " + ".join(
        f"{overlap} * {numer / denom - overall_ratio}D"
        for overlap, (_, numer, denom) in zip(overlaps, seasons, strict=True)
    )
    return f"({overall_ratio}D + ({weighted_deviations}) / greatest({' + '.join(overlaps)}, 1))"


def _build_band_ratio_sql(predictions: DataFrame, prediction_col: str) -> str:
    """Build a SQL expression for the calibration factor of a customer's frequency band.

    The factor is the band's actual-to-predicted revenue ratio relative to the overall ratio, shrunk
    towards 1 for bands with few examples.
    """
    sums = predictions.groupBy(expr(_FREQUENCY_BAND_SQL).alias("band")).agg(
        count("*").alias("examples"),
        F.sum(col("actual_revenue").cast("double")).alias("actual"),
        F.sum(prediction_col).alias("estimated"),
    )
    bands = [row for row in sorted(sums.collect()) if row.estimated > 0]
    if not any(row.actual for row in bands):
        return "1D"
    overall_ratio = sum(row.actual for row in bands) / sum(
        row.estimated for row in bands
    )
    ratios = [1.0] * _BANDS
    for band, num_examples, actual, estimated in bands:
        weight = num_examples / (num_examples + _HALF_TRUST_ROWS)
        ratios[band] += weight * (actual / estimated / overall_ratio - 1)
    return f"array({', '.join(f'{ratio}D' for ratio in ratios)})[{_FREQUENCY_BAND_SQL}]"


def fit_lapse_risk(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression that adds `risk`, the probability of no purchase in the horizon.

    Falls back to the Laplace-smoothed base rate unless both classes are present. The odds are then
    calibrated per season against observed lapses. Risk fitted on shorter windows is compounded to
    the full horizon.
    """
    num_rows, num_lapsed, window_fraction = training.agg(
        count("*"), count_if("lapsed"), F.max("window")
    ).first()
    if 0 < num_lapsed < num_rows:
        risk_stage = GeneralizedLinearRegression(
            family="binomial",
            predictionCol="window_risk",
            regParam=_RIDGE_PENALTY,
            tol=1e-3,
        )
    else:
        risk_stage = _make_sql_transformer(
            window_risk=f"{(num_lapsed + 1) / (num_rows + 2)}D"
        )
    stages = [
        _make_sql_transformer(accounts=f"greatest(frequency / {ORDINARY_INVOICES}, 1)"),
        _make_sql_transformer(**PREDICTORS),
        VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
        risk_stage,
    ]
    labelled = training.withColumn("label", col("lapsed").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    # Estimate a per-season intercept with a single Newton step.
    log_odds_shift = _build_seasonal_ratio_sql(
        model.transform(labelled),
        "label - window_risk",
        "window_risk * (1 - window_risk)",
    )
    weight = f"window_risk * exp(greatest(least({log_odds_shift}, 2), -2))"
    risk = (
        f"pow({weight} / ({weight} + 1 - window_risk), {1 / (window_fraction or 1)}D)"
    )
    return PipelineModel(
        [*model.stages, _make_sql_transformer(risk=f"least({risk}, 1)")]
    )


def fit_future_spend(training: DataFrame) -> PipelineModel:
    """Fit a two-part model for `predicted_revenue`: purchase probability times conditional spend.

    Conditional spend is fitted on a log scale, which ranks customers but gives biased amounts. The
    prediction is therefore calibrated against actual revenue, first by recent purchase frequency
    and then by season.
    """
    lapse_model = fit_lapse_risk(training)
    buyers = lapse_model.transform(
        training.filter(col("actual_revenue") > 0)
    ).withColumn("label", log(col("actual_revenue") / col("accounts")))
    min_label, max_label = buyers.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        stages = []
        spend_per_account = f"{0 if max_label is None else math.exp(max_label)}D"
    else:
        spend_model = GeneralizedLinearRegression(
            predictionCol="log_spend", regParam=_RIDGE_PENALTY
        ).fit(buyers)
        stages = [spend_model]
        spend_per_account = f"exp(least(log_spend, {max_label}D))"
    stages = [
        *lapse_model.stages,
        *stages,
        _make_sql_transformer(product=f"(1 - risk) * accounts * {spend_per_account}"),
    ]
    band_factor = _build_band_ratio_sql(
        PipelineModel(stages).transform(training), "product"
    )
    stages = [*stages, _make_sql_transformer(unscaled=f"product * {band_factor}")]
    predictions = PipelineModel(stages).transform(training)
    seasonal_factor = _build_seasonal_ratio_sql(
        predictions, "actual_revenue / if(window > 0, window, 1)", "unscaled"
    )
    return PipelineModel(
        [
            *stages,
            _make_sql_transformer(
                predicted_revenue=f"unscaled * greatest({seasonal_factor}, 0)"
            ),
        ]
    )


def train(
    sales: DataFrame, fit: FitFunction, cutoff: datetime, model_path: str | None
) -> PipelineModel:
    """Fit a model on the materialised sales up to `cutoff`.

    If `model_path` is given, the model is saved there. The path must not already exist.
    """
    with kept_in_memory(build_training_set(sales, cutoff)) as training:
        model = fit(training)
    if model_path:
        model.save(model_path)
    return model


def hold_out(
    sales: DataFrame, fit: FitFunction, model_path: str | None = None
) -> DataFrame:
    """Train with the last 90 days held out, and return predictions and actuals for that period."""
    cutoff = get_latest_sale_time(sales) - FORECAST_HORIZON
    return train(sales, fit, cutoff, model_path).transform(
        build_customer_features(sales, [cutoff])
    )


def forecast(sales: DataFrame, model_path: str, as_of: datetime) -> DataFrame:
    """Score every customer with a saved model, using their features at `as_of`."""
    require_path(sales.sparkSession, model_path, "model")
    features = build_customer_features(sales, [as_of]).drop("lapsed", "actual_revenue")
    return PipelineModel.load(model_path).transform(features)


def get_segments_as_of(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's `segment` at `as_of`, shuffling the materialised sales only once."""
    historical_sales = sales.filter(col("invoice_date") <= moment_literal(as_of))
    totals = aggregate_by_key(historical_sales, ["customer_id"], customer_totals)
    return score_and_segment(with_recency(totals, as_of)).select(
        "customer_id", "segment"
    )


def forecast_segment_revenue(sales: DataFrame, model_path: str) -> DataFrame:
    """Train and save a spend model, and aggregate its forecasts by current segment.

    Each total is reported with the segment's relative error from a backtest that holds out the last
    90 days. The error is null if the actual total is zero or missing.
    """
    latest_sale_time = get_latest_sale_time(sales)
    cutoff = latest_sale_time - FORECAST_HORIZON
    lapses = F.sum("risk")
    revenue = F.sum("predicted_revenue")

    def aggregate_forecasts(
        forecasts: DataFrame, as_of: datetime, **aggregates: Column
    ) -> DataFrame:
        segmented = get_segments_as_of(sales, as_of).join(forecasts, "customer_id")
        return materialize(
            aggregate_by_segment(
                segmented, *[aggregates[name].alias(name) for name in aggregates]
            )
        )

    def run_forecast() -> DataFrame:
        forecasts = train(
            sales, fit_future_spend, latest_sale_time, model_path
        ).transform(build_customer_features(sales, [latest_sale_time]))
        return aggregate_forecasts(
            forecasts,
            latest_sale_time,
            expected_lapses=lapses,
            expected_revenue=revenue,
        )

    def run_backtest() -> DataFrame:
        return aggregate_forecasts(
            hold_out(sales, fit_future_spend),
            cutoff,
            lapses_error=try_divide(lapses, count_if("lapsed")) - 1,
            revenue_error=try_divide(revenue, F.sum("actual_revenue")) - 1,
        )

    segment_forecasts, backtest_errors = run_concurrently(
        sales.sparkSession, run_forecast, run_backtest
    )
    return segment_forecasts.fillna(0.0).join(
        backtest_errors.drop("customers"), ["segment_order", "segment"]
    )
