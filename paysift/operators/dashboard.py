"""Metrics for the analyst dashboard.

A *selection* is one combination of the four filters: ``countries``, ``transaction_types`` and
``customer_ids``, which are lists, and ``new_country_flag``. Null or empty means no filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    size,
    when,
)

from paysift.operators.frames import union_all
from paysift.operators.joins import join_skewed
from paysift.operators.ordering import RANGE_ID, with_running_totals
from paysift.schema import OUTLIER_FLAG, QUEUE_RANK, RISK_SCORE
from paysift.sources.scratch import checkpoint

AMOUNT_BANDS = (0, 10, 30, 100, 300, 1000, 3000, 10000, 30000)

# Filterable queue columns, ordered from most to least selective.
FILTERS = ("customer_id", "country", "transaction_type", "is_new_country")

_CUBE_DIMENSIONS = ("country", "transaction_type", "is_new_country")
_NO_FILTER = "none"
_RANKS_PER_SLICE = 100_000


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("flagged_transactions"),
        F.max(RISK_SCORE).alias("highest_risk_score"),
        avg(RISK_SCORE).alias("average_risk_score"),
    ]


def _filter_values(*extra_pairs: Column) -> Column:
    """Build a map from each filter column's name to its value, cast to string."""
    pairs = [part for name in FILTERS for part in (lit(name), col(name).cast("string"))]
    return create_map(*pairs, *extra_pairs)


def summary_metrics(queue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the alert count and the max and mean risk score, optionally grouped by ``by``."""
    return queue.groupBy(*by).agg(*_summary_aggregates())


def summary_tiles(queue: DataFrame) -> DataFrame:
    """Compute summary metrics for the whole queue and for each value of each filter column."""
    total = summary_metrics(queue).selectExpr(
        "'total' AS tile", "string(NULL) AS tile_value", "*"
    )
    values = queue.select(
        RISK_SCORE, explode(_filter_values()).alias("tile", "tile_value")
    )
    return total.unionByName(summary_metrics(values, ["tile", "tile_value"]))


def filter_queue(
    queue: DataFrame,
    countries: Sequence[str] = (),
    transaction_types: Sequence[str] = (),
    new_country_flag: int | None = None,
    customer_ids: Sequence[str] = (),
) -> DataFrame:
    """Filter alerts by one selection. Predicates are pushed down to the scan of a stored queue."""
    flags = () if new_country_flag is None else (new_country_flag,)
    for column, values in zip(
        FILTERS, (customer_ids, countries, transaction_types, flags)
    ):
        if values:
            queue = queue.filter(col(column).isin(*values))
    return queue


def match_selections(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per alert and matching selection, tagged with its ``selection_id``.

    Each selection is keyed by the values of its most selective filter, and each alert by its four
    filter values plus a "no filter" sentinel. An equi-join on these keys produces the candidates
    that the remaining filters are applied to, which avoids a cross join.
    """
    join_keys = _filter_values(lit(_NO_FILTER), lit(_NO_FILTER))
    keyed_alerts = queue.select("*", explode(join_keys).alias("_filter", "_value"))
    matches = join_skewed(
        keyed_alerts, _explode_selections(selections), ["_filter", "_value"]
    )
    for column in FILTERS[1:]:
        selected = col(f"_chosen_{column}")
        is_match = array_contains(selected, col(column).cast("string"))
        matches = matches.filter(selected.isNull() | is_match)
    return matches.select("selection_id", *queue.columns)


def _explode_selections(selections: DataFrame) -> DataFrame:
    """Explode each selection on its first active filter, keeping the other filters as arrays.

    An active customer filter is always first, so its potentially long list is never duplicated.
    """
    flags = array_compact(array(col("new_country_flag").cast("string")))
    arrays = [col("customer_ids"), col("countries"), col("transaction_types"), flags]
    selected = {
        name: when(size(values) > 0, values) for name, values in zip(FILTERS, arrays)
    }
    active_filters = [
        when(values.isNotNull(), name) for name, values in selected.items()
    ]
    key_values = coalesce(*selected.values(), lit([_NO_FILTER]))
    return selections.select(
        "selection_id",
        coalesce(*active_filters, lit(_NO_FILTER)).alias("_filter"),
        explode(array_distinct(key_values)).alias("_value"),
        *(selected[name].alias(f"_chosen_{name}") for name in FILTERS[1:]),
    )


def selection_views(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's alerts, with ``view_rank`` as their row number in queue order."""
    matches = checkpoint(match_selections(queue, selections))
    bucketed = matches.withColumn(RANGE_ID, floor(col(QUEUE_RANK) / _RANKS_PER_SLICE))
    ranked = with_running_totals(
        bucketed, {"view_rank": lit(1)}, [QUEUE_RANK], ["selection_id"]
    )
    return ranked.select("selection_id", col("view_rank").cast("int"), *queue.columns)


def selection_metrics(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute summary metrics per selection, including selections with no matching alerts."""
    return _selection_totals(_match_aggregated_cells(queue, selections), selections)


def selection_counts(queue: DataFrame, selections: DataFrame, column: str) -> DataFrame:
    """Count alerts per selection and value of the filter ``column``."""
    metrics = _aggregate_cell_metrics(
        _match_aggregated_cells(queue, selections), column
    )
    return metrics.select("selection_id", column, "flagged_transactions")


def selection_tiles(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Build all dashboard tiles for each selection: the total, two charts and the alert list."""
    cells = checkpoint(_match_aggregated_cells(queue, selections))
    tiles = {"total": _selection_totals(cells, selections)}
    for dimension in ("country", "transaction_type"):
        tiles[dimension] = _aggregate_cell_metrics(
            cells, col(dimension).alias("tile_value")
        )
    tiles["alert"] = match_selections(queue, selections).selectExpr(
        "selection_id",
        "transaction_id AS tile_value",
        "1L AS flagged_transactions",
        f"{RISK_SCORE} AS highest_risk_score",
        f"{RISK_SCORE} AS average_risk_score",
        QUEUE_RANK,
        "amount_eur",
    )
    combined = union_all(df.withColumn("tile", lit(name)) for name, df in tiles.items())
    return combined.select("selection_id", "tile", *tiles["alert"].columns[1:])


def _match_aggregated_cells(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Pre-aggregate by filter values, merging unselected customers, then ``match_selections``."""
    selected_customers = selections.select(
        explode("customer_ids").alias("named")
    ).distinct()
    aggs = [
        F.sum("alerts").alias("alerts"),
        F.max("top").alias("top"),
        F.sum("risk").alias("risk"),
    ]
    risk = col(RISK_SCORE)
    cells = (
        queue.withColumns({"alerts": lit(1), "top": risk, "risk": risk})
        .groupBy(*FILTERS)
        .agg(*aggs)
        .join(selected_customers, col("customer_id") == col("named"), "left")
        .groupBy(col("named").alias("customer_id"), *FILTERS[1:])
        .agg(*aggs)
    )
    return match_selections(cells, selections)


def _aggregate_cell_metrics(cells: DataFrame, *by: Column | str) -> DataFrame:
    return cells.groupBy("selection_id", *by).agg(
        F.sum("alerts").alias("flagged_transactions"),
        F.max("top").alias("highest_risk_score"),
        (F.sum("risk") / F.sum("alerts")).alias("average_risk_score"),
    )


def _selection_totals(cells: DataFrame, selections: DataFrame) -> DataFrame:
    selection_ids = selections.select("selection_id")
    totals = selection_ids.join(_aggregate_cell_metrics(cells), "selection_id", "left")
    return totals.fillna({"flagged_transactions": 0})


def metrics_cube(queue: DataFrame) -> DataFrame:
    """Compute summary metrics for every combination of the country, type and new-country filters.

    ``open_filters`` is the grouping ID: one bit per unset filter, to distinguish it from a null.
    """
    alert_count, *risk_aggs = _summary_aggregates()
    customer_count = count_distinct("customer_id").alias("flagged_customers")
    grouping_id = F.grouping_id().cast("int").alias("open_filters")
    cube = queue.cube(*_CUBE_DIMENSIONS).agg(
        alert_count, customer_count, *risk_aggs, grouping_id
    )
    return cube.select("open_filters", *cube.columns[:-1])


def amount_risk_points(queue: DataFrame) -> DataFrame:
    """Return one point per alert for the amount vs. risk scatter plot."""
    return queue.select("transaction_id", "amount_eur", RISK_SCORE)


def risk_band() -> Column:
    """Round the risk score down to an integer band. A score of 100 falls in band 99."""
    return least(floor(RISK_SCORE), lit(99)).cast("int").alias("risk_band")


def amount_risk_cells(
    scored: DataFrame, bands: Sequence[int] = AMOUNT_BANDS
) -> DataFrame:
    """Count all and flagged transactions per amount and risk band, for a binned scatter plot."""
    band_cases = [
        when(col("amount_eur") >= low, low) for low in sorted(bands, reverse=True)
    ]
    return scored.groupBy(coalesce(*band_cases).alias("amount_from"), risk_band()).agg(
        count("*").alias("transactions"),
        count_if(col(OUTLIER_FLAG) == 1).alias("flagged_transactions"),
    )
