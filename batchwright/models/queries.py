"""Queries that apply the models to the warehouse. Predictive models train only on older rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import is_in, literal
from batchwright.models import abnormal_loads, offer_acceptance, source_types
from batchwright.models.staging_time import StagingModel, staging_timings
from batchwright.operators.control import batch_sizes
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.tables import CONTROL, EXECUTION_LOG
from batchwright.sources.scratch import materialize
from batchwright.sources.warehouse import open_branch, open_tables, read_table


def predict_offer_acceptance(
    spark: SparkSession, location: str, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Predict acceptance of offers sent on or after ``cutoff``, training on earlier offers."""
    branch = open_branch(spark, location)
    offers = offer_acceptance.label_offers(branch.read(APPLICATIONS.fact))
    before_cutoff = f"job_offr_sent_date < {literal(cutoff)}"
    offer_acceptance.train(branch, offers.filter(before_cutoff))
    scored_df = offer_acceptance.score(branch, offers.filter(f"NOT {before_cutoff}"))
    return scored_df.selectExpr(*APPLICATIONS.key_columns, "accepted", "probability")


def infer_source_type(
    spark: SparkSession, location: str, newest_batches: int = 2
) -> DataFrame:
    """Predict the source type of each sub-source name first seen in the latest batches."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    is_new = is_in("first_batch", list(batch_sizes(extract))[-newest_batches:])
    names_df = materialize(source_types.extract_type_labels(extract))
    rules = source_types.learn_rules(names_df.filter(f"NOT {is_new}"))
    return source_types.suggest_types(
        names_df.filter(is_new).drop("first_batch"), rules
    )


def predict_staging_time(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Return actual and predicted staging durations from ``cutoff`` on, to identify slow runs."""
    timings = materialize(staging_timings(read_table(spark, location, EXECUTION_LOG)))
    before_cutoff = f"ended_at < {literal(cutoff)}"
    model = StagingModel.fit(timings.filter(before_cutoff))
    return model.predict(timings.filter(f"NOT {before_cutoff}").drop("ended_at"))


def detect_abnormal_loads(spark: SparkSession, location: str) -> DataFrame:
    """Score each recorded load against its feed's typical volume, arrival time and update ratio."""
    tables = open_tables(spark, location)
    loads = abnormal_loads.compute_load_measures(
        tables.read(CONTROL), tables.read(EXECUTION_LOG)
    )
    return abnormal_loads.flag_abnormal(loads)
