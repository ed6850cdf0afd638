"""Train the ROAS model on the gold table and publish its predictions."""

from functools import partial

from pyspark.sql import DataFrame

from tillmark.models.roas import RoasModel
from tillmark.plans.refresh import daily_refresh
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import ROI_DASHBOARD, Warehouse

MODEL = "gold.roas_model"
MODEL_METRICS = "gold.roas_model_metrics"
DAILY_PREDICTIONS = "gold.roas_predictions"
PLAN_PREDICTIONS = "gold.plan_predictions"


def train_model(warehouse: Warehouse, report: DataFrame) -> None:
    """Train a model on ``report`` and overwrite the stored model."""
    RoasModel.train(report).save(warehouse.table(MODEL))


def load_model(warehouse: Warehouse) -> RoasModel:
    """Load the currently published model."""
    return RoasModel.load(warehouse.table(MODEL))


def predict_plans(warehouse: Warehouse, plans_df: DataFrame) -> None:
    """Score ``plans_df`` with the stored model and overwrite the plan predictions."""
    scored_df = load_model(warehouse).score(plans_df)
    predictions_df = scored_df.select("plan_id", "plan_date", "predicted_roas")
    warehouse.table(PLAN_PREDICTIONS).replace(predictions_df)


def refresh_model(warehouse: Warehouse) -> None:
    """Retrain on the gold table; store the model, its evaluation metrics and daily predictions."""
    report_df = warehouse.read(ROI_DASHBOARD)
    train_model(warehouse, report_df)
    model = load_model(warehouse)
    predictions_df = model.score(report_df).select("date", "roas", "predicted_roas")
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(MODEL_METRICS).replace, model.evaluate(report_df)),
        partial(warehouse.table(DAILY_PREDICTIONS).replace, predictions_df),
    )


def landing_to_predictions(
    warehouse: Warehouse,
    transactions_landing: str,
    marketing_landing: str,
    **refresh_options
) -> None:
    """Run :func:`daily_refresh` with ``refresh_options``, then :func:`refresh_model`."""
    daily_refresh(warehouse, transactions_landing, marketing_landing, **refresh_options)
    refresh_model(warehouse)
