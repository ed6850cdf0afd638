"""Training, evaluation and scoring of the daily ROAS regression model, and revenue forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import forecast, roas_studies
from tillmark.models.roas import RoasModel
from tillmark.plans import predictions
from tillmark.queries import inputs
from tillmark.scratch import materialize
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import Warehouse


def roas_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model and return its coefficients, read back from the warehouse.

    The model is a least squares regression of daily ROAS on spend, clicks and conversions. Days
    missing any of these four values are excluded, and the query fails if no days remain.
    """
    return _create_trained_warehouse(inputs.report(spark, folder)).read(
        predictions.MODEL
    )


def roas_model_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's error metrics and R squared on its training data.

    In-sample metrics are optimistic. Use ``roas_model_backtest`` for out-of-sample evaluation.
    """
    report = materialize(inputs.report(spark, folder))
    return predictions.load_model(_create_trained_warehouse(report)).evaluate(report)


def roas_model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ROAS for every spend plan using the stored model.

    Predictions are not clipped, and are null for plans with a missing or infinite feature value.
    See ``spend_plan_uncertainty`` for uncertainty estimates.
    """
    warehouse = _create_trained_warehouse(inputs.report(spark, folder))
    predictions.predict_plans(warehouse, read_extract(spark, folder, "spend_plans"))
    return warehouse.read(predictions.PLAN_PREDICTIONS)


def best_spend_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three plans by predicted gain for each plan date.

    Gain is predicted revenue minus spend, and may be negative. Ties are broken by lowest plan id.
    """
    model = RoasModel.train(inputs.report(spark, folder))
    return model.best_plans(read_extract(spark, folder, "spend_plans"))


def roas_model_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Return fitted daily ROAS with and without weekday and month effects.

    Comparing both with actual ROAS shows how much of the model's error is due to seasonality.
    """
    return roas_studies.fit_seasonal_effects(inputs.report(spark, folder))


def roas_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's monthly error in an expanding-window backtest.

    A month is evaluated once 60 days of prior data exist. The model is only useful where it beats
    ``baseline_error``, the error from predicting the historical mean.
    """
    return roas_studies.backtest(inputs.report(spark, folder))


def roas_model_ridge_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation error of five ridge penalties and flag the best one.

    Spend, clicks and conversions are collinear, which makes the coefficients unstable.
    Regularization stabilizes them, and five-fold cross-validation selects its strength.
    """
    return roas_studies.select_ridge_penalty(inputs.report(spark, folder))


def roas_model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard error and variance inflation factor (VIF) of each model term.

    A coefficient within two standard errors of zero is not significant. A VIF above about ten
    means the feature's effect cannot be separated from those of the other features.
    """
    return roas_studies.term_diagnostics(inputs.report(spark, folder))


def spend_plan_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the uncertainty of each plan's predicted ROAS and flag extrapolations.

    A linear model returns a prediction even for inputs far outside its training data. Plans flagged
    as extrapolations should not be chosen on their prediction alone.
    """
    plans_df = read_extract(spark, folder, "spend_plans")
    return roas_studies.plan_uncertainty(inputs.report(spark, folder), plans_df)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time daily revenue forecasts for the four weeks after each month end.

    Each row also includes actual revenue and a seasonal naive baseline that repeats the last week.
    """
    return forecast.monthly_forecasts(inputs.orders(spark, folder))


def _create_trained_warehouse(report: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(report.sparkSession)
    predictions.train_model(warehouse, report)
    return warehouse
