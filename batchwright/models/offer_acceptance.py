"""Predict offer acceptance using logistic regression on features known when the offer is sent.

The model is stored as two warehouse tables, committed together: the median pay per job and
currency, and the coefficient of each feature. Scoring depends only on these tables.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.text import fold
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, measure_size, store_sized
from batchwright.operators.partitions import coalesce_for_sketching
from batchwright.plans.tables import Table
from batchwright.reports.recruiting import filter_sent_offers
from batchwright.sources.inline import create_literal_df
from batchwright.sources.scratch import Scratch
from batchwright.sources.tables import Tables
from batchwright.sources.warehouse import Warehouse

TYPICAL_PAY = Table(
    "offer_model_typical_pay",
    {"job_key": "string", "currency": "string", "typical_pay": "double"},
)
WEIGHTS = Table(
    "offer_model_weights",
    {"predictor": "string", "weight": "double"},
    owner=TYPICAL_PAY.name,
)

_PAY_GROUP = ["job_key", "currency"]
_PAY_RATIO = "try_divide(CAST(job_offr_base_amt_local AS double), typical_pay)"

# Every feature is 0 for a baseline offer, and nulls are imputed as 0. Pay far from the group
# median is ignored, because such outliers were most likely entered in the wrong unit.
PREDICTORS = {
    "referred": "refrl_flag = 1",
    "must_relocate": "reloc_req_flag = 1",
    "needs_immigration": "immi_req_flag = 1",
    "may_work_in_eu": "eu_wrk_elig_flag = 1",
    "has_bonus": "job_offr_bonus_amt_local > 0",
    "has_signing_bonus": "job_offr_sign_bonus_amt_local > 0",
    "has_options": "job_offr_stock_optn_cnt > 0",
    "relative_pay": f"IF({_PAY_RATIO} BETWEEN 0.5 AND 2, ln({_PAY_RATIO}), 0)",
    "slowness": "tanh((datediff(job_offr_sent_date, job_app_create_date) - 28) / 56)",
}


def label_offers(applications: DataFrame) -> DataFrame:
    """Label sent offers with ``accepted``: 1, 0, or null if neither or both responses exist."""
    accepted = "job_offr_accpt_date IS NOT NULL"
    declined = "job_offr_decln_date IS NOT NULL"
    return filter_sent_offers(applications).selectExpr(
        "*",
        f"IF(({accepted}) != ({declined}), CAST({accepted} AS int), NULL) AS accepted",
        f"{fold('job_code')} AS job_key",
        f"{fold('job_offr_sal_currn_code')} AS currency",
    )


def train(warehouse: Warehouse, offers: DataFrame) -> None:
    """Train the model on the output of ``label_offers`` and publish it to the warehouse."""
    spark = warehouse.spark
    median_expr = (
        "percentile_approx(CAST(job_offr_base_amt_local AS double), 0.5, 1000)"
    )
    offers_with_pay = offers.filter(
        "job_offr_base_amt_local > 0 AND job_key != '' AND currency != ''"
    )
    typical_pay = store_sized(
        aggregate(
            coalesce_for_sketching(offers_with_pay), _PAY_GROUP, typical_pay=median_expr
        )
    )

    labeled_df = _with_predictors(offers.filter("accepted IS NOT NULL"), typical_pay)
    train_df = labeled_df.selectExpr(
        "accepted AS label", f"array({', '.join(PREDICTORS)}) AS inputs"
    )
    # Add one baseline row per class to keep the fit finite when the data is single-class or empty.
    prior_rows = [{"label": label, "inputs": [0] * len(PREDICTORS)} for label in (0, 1)]
    train_df = train_df.union(
        create_literal_df(spark, prior_rows, "label int, inputs array<double>")
    )
    with Scratch(spark, "offers") as scratch:
        features_df = scratch.store(train_df).withColumn(
            "features", array_to_vector(F.col("inputs"))
        )
        model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4).fit(
            features_df
        )

    weights = dict(
        zip(PREDICTORS, model.coefficients, strict=True), intercept=model.intercept
    )
    weight_rows = (
        {"predictor": name, "weight": float(weight)} for name, weight in weights.items()
    )
    transaction = warehouse.transaction().replace(TYPICAL_PAY, typical_pay.rows)
    transaction.replace(
        WEIGHTS, create_literal_df(spark, weight_rows, WEIGHTS.ddl)
    ).commit()


def score(tables: Tables, offers: DataFrame) -> DataFrame:
    """Add the published model's acceptance ``probability`` to the output of ``label_offers``."""
    weights = dict(tables.read(WEIGHTS).collect())
    if not weights:
        raise LookupError(
            "no offer acceptance model has been trained in this warehouse"
        )
    terms = [
        f"{weights['intercept']}D",
        *(f"{weights[name]}D * {name}" for name in PREDICTORS),
    ]
    return _with_predictors(offers, measure_size(tables.read(TYPICAL_PAY))).selectExpr(
        *offers.columns, f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability"
    )


def _with_predictors(offers: DataFrame, typical_pay: Sized) -> DataFrame:
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in PREDICTORS.items()
    )
    return join_dimension(offers, typical_pay, _PAY_GROUP).selectExpr(
        "*", *feature_exprs
    )
