"""Analyst dashboard queries over the queue built from the stored scores."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import dashboard
from paysift.operators.frames import union_all
from paysift.operators.queue import join_scores
from paysift.operators.risk import with_risk
from paysift.plans.publishing import publish_scores, republish_with_revisions
from paysift.queries.inputs import Inputs
from paysift.queries.queue import QUEUE_SQL, REVISED_QUEUE_SQL, SCORED_TRANSACTIONS_SQL
from paysift.schema import IDENTITY_COLUMNS, QUEUE_RANK, RISK_SCORE

_DISPLAY_COLUMNS = (
    *IDENTITY_COLUMNS,
    RISK_SCORE,
    "amount_eur",
    "country",
    "transaction_type",
    "is_new_country",
)

_KPI_AGGREGATES_SQL = """
    count(ml_risk_score) AS flagged_transactions, max(ml_risk_score) AS highest_risk_score,
    avg(ml_risk_score) AS average_risk_score"""

# SQL template; {queue} is the query that produces the gold table.
_MATCHES_IN_SQL = """
SELECT * FROM dashboard_selections JOIN ({queue})
  ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
 AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, transaction_type))
 AND (coalesce(len(customer_ids), 0) = 0 OR list_contains(customer_ids, customer_id))
 AND coalesce(new_country_flag = is_new_country, true)"""

_MATCHES_SQL = _MATCHES_IN_SQL.format(queue=QUEUE_SQL)


def _load_alerts_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.published_queue(), inputs.table("dashboard_selections")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queue, then compute the dashboard's summary tiles from the stored table.

    Returns one row for the total and one for each filter value.
    """
    return dashboard.summary_tiles(Inputs(spark, data_dir).published_queue())


DASHBOARD_REFRESH_SQL = f"""
WITH queue AS ({QUEUE_SQL})
SELECT 'total' AS tile, NULL::VARCHAR AS tile_value, {_KPI_AGGREGATES_SQL} FROM queue""" + "".join(
    f" UNION ALL SELECT '{name}', {name}::VARCHAR, {_KPI_AGGREGATES_SQL} FROM queue GROUP BY {name}"
    for name in ("country", "transaction_type", "is_new_country", "customer_id")
)


def gold_dashboard_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard tiles for each saved selection, before and after score revisions.

    All tiles in a ``publication`` use one snapshot of the gold table, so they are consistent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_scores()
    selections = inputs.table("dashboard_selections")
    publish_scores(warehouse, warehouse.features.read(), warehouse.scores.read())
    initial_queue = warehouse.queue.read()
    republish_with_revisions(warehouse, inputs.table("score_revisions"))
    return union_all(
        dashboard.selection_tiles(queue, selections).selectExpr(
            f"{version} AS publication", "*"
        )
        for version, queue in enumerate([initial_queue, warehouse.queue.read()], 1)
    )


GOLD_DASHBOARD_SERVE_SQL = f"""
WITH matches AS MATERIALIZED (
    SELECT 1 AS publication, * FROM ({_MATCHES_SQL})
    UNION ALL SELECT 2, * FROM ({_MATCHES_IN_SQL.format(queue=REVISED_QUEUE_SQL)}))
SELECT publication, selection_id, 'total' AS tile, NULL::VARCHAR AS tile_value, {_KPI_AGGREGATES_SQL},
       NULL::INT AS analyst_queue_rank, NULL::DOUBLE AS amount_eur
FROM (SELECT unnest([1, 2]) AS publication, selection_id FROM dashboard_selections)
LEFT JOIN matches USING (publication, selection_id) GROUP BY 1, 2
UNION ALL SELECT publication, selection_id, 'alert', transaction_id, 1, ml_risk_score,
                 ml_risk_score, analyst_queue_rank, amount_eur FROM matches""" + "".join(
    f""" UNION ALL SELECT publication, selection_id, '{name}', {name}, {_KPI_AGGREGATES_SQL}, NULL, NULL
         FROM matches GROUP BY 1, 2, 4"""
    for name in ("country", "transaction_type")
)


def investigation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts matching each saved filter selection, numbered from 1 in queue order.

    Alerts also keep their global queue rank, so filtering does not hide differences in priority.
    """
    alerts, selections = _load_alerts_and_selections(spark, data_dir)
    return dashboard.selection_views(
        alerts.select(QUEUE_RANK, *_DISPLAY_COLUMNS), selections
    )


INVESTIGATION_VIEW_SQL = f"""
SELECT selection_id,
       (row_number() OVER (PARTITION BY selection_id ORDER BY analyst_queue_rank))::INT view_rank,
       analyst_queue_rank, {", ".join(_DISPLAY_COLUMNS)}
FROM ({_MATCHES_SQL})"""


def queue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count and the maximum and mean risk score for each saved selection."""
    return dashboard.selection_metrics(*_load_alerts_and_selections(spark, data_dir))


QUEUE_KPIS_SQL = f"""
SELECT selection_id, {_KPI_AGGREGATES_SQL}
FROM dashboard_selections LEFT JOIN ({_MATCHES_SQL}) USING (selection_id) GROUP BY ALL"""


def flagged_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by saved selection and country for the dashboard's bar chart."""
    return dashboard.selection_counts(
        *_load_alerts_and_selections(spark, data_dir), "country"
    )


FLAGGED_BY_COUNTRY_SQL = f"""
SELECT selection_id, country, count(*) AS flagged_transactions FROM ({_MATCHES_SQL}) GROUP BY ALL"""


def flagged_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by saved selection and payment type for the dashboard's bar chart."""
    return dashboard.selection_counts(
        *_load_alerts_and_selections(spark, data_dir), "transaction_type"
    )


FLAGGED_BY_TYPE_SQL = f"""
SELECT selection_id, transaction_type, count(*) AS flagged_transactions
FROM ({_MATCHES_SQL}) GROUP BY ALL"""


def queue_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of alert, customer and risk metrics over country, type and new-country flag.

    A dashboard can serve filter changes from this small aggregate without scanning the queue.
    """
    return dashboard.metrics_cube(Inputs(spark, data_dir).published_queue())


QUEUE_KPI_CUBE_SQL = f"""
SELECT grouping(country, transaction_type, is_new_country)::INT AS open_filters, country,
       transaction_type, is_new_country, count(*) AS flagged_transactions,
       count(DISTINCT customer_id) AS flagged_customers, max(ml_risk_score) AS highest_risk_score,
       avg(ml_risk_score) AS average_risk_score
FROM ({QUEUE_SQL}) GROUP BY CUBE (country, transaction_type, is_new_country) HAVING count(*) > 0"""


def amount_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scatter plot point per alert, to show whether only large amounts rank high."""
    return dashboard.amount_risk_points(Inputs(spark, data_dir).published_queue())


AMOUNT_VS_RISK_SQL = (
    f"SELECT transaction_id, amount_eur, ml_risk_score FROM ({QUEUE_SQL})"
)


def amount_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all scored payments into an amount-by-risk heat map with an alert count per cell.

    The result has at most 900 cells regardless of input size.
    """
    inputs = Inputs(spark, data_dir)
    return dashboard.amount_risk_cells(
        join_scores(inputs.silver(), with_risk(inputs.scores()))
    )


AMOUNT_RISK_GRID_SQL = f"""
SELECT list_max([low FOR low IN {list(dashboard.AMOUNT_BANDS)} IF low <= amount_eur]) amount_from,
       least(floor(ml_risk_score), 99)::INT AS risk_band, count(*) AS transactions,
       count(*) FILTER (model_outlier_flag = 1) AS flagged_transactions
FROM ({SCORED_TRANSACTIONS_SQL}) GROUP BY 1, 2"""
