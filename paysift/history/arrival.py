"""Point-in-time velocity and country features, as of each transaction's ingestion time.

A *load* is the set of rows sharing an ingestion time. A row's counts include the rows in its
event-time window from the same load or an earlier one. A window function cannot apply both
orderings at once, and a self-join is quadratic. Instead, a customer's loads are recursively halved,
as in merge sort: each pair of loads is split across the first and second half of exactly one block,
and within a block a regular event-time window computes the counts.

Rows are pre-aggregated per second and partitioned by day, so a hot customer cannot overload a task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from paysift.functions.times import DAY, HOUR
from paysift.history.activity import lagged_cumulative_sum, trailing_sum
from paysift.history.sequence import event_order_key
from paysift.history.timeline import SECOND
from paysift.operators.frames import deal_by
from paysift.operators.joins import join_skewed
from paysift.schema import ARRIVAL_COLUMNS, COUNT_FEATURES
from paysift.sources.scratch import checkpoint

_BEFORE_ALL_LOADS = -(2**62)
_CUSTOMER_DAY = ["customer_id", "_day"]
_MOMENT = [*_CUSTOMER_DAY, SECOND, "_load"]


def arrival_features(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute features for the silver rows in ``new_df``, given prior history in ``existing_df``.

    Both inputs are read several times. ``existing_df`` may be limited to customers in ``new_df``.
    """
    new_events = _to_timeline_events(new_df, unix_micros("ingested_at"))
    history = new_events.unionByName(
        _to_timeline_events(existing_df, lit(_BEFORE_ALL_LOADS))
    )

    # A row affects its own day and the next, and only days with new rows need to be computed.
    exploded_df = history.withColumn("_day", explode(array("_day", col("_day") + 1)))
    affected_days = checkpoint(new_events.select(*_CUSTOMER_DAY).distinct())
    relevant_df = join_skewed(exploded_df, affected_days, _CUSTOMER_DAY, "left_semi")
    n_rows = history.count()
    cells = deal_by(
        relevant_df.groupBy(*_MOMENT, "country").count(), _CUSTOMER_DAY, 2 * n_rows
    )
    return (
        join_skewed(
            new_events, checkpoint(_sum_deltas_as_of_load(_steps(cells))), _MOMENT
        )
        .join(_find_new_country_rows(history, n_rows), "transaction_id", "left")
        .fillna({"is_new_country": 0})
        .select(*ARRIVAL_COLUMNS, *COUNT_FEATURES)
    )


def _to_timeline_events(rows: DataFrame, load: Column) -> DataFrame:
    second = unix_seconds("transaction_timestamp")
    time_columns = {SECOND: second, "_day": floor(second / DAY), "_load": load}
    return rows.select(*ARRIVAL_COLUMNS).withColumns(time_columns)


def _find_new_country_rows(history: DataFrame, n_rows: int) -> DataFrame:
    """Find rows that, at ingestion, were the customer's earliest in a country but not overall."""

    def running_min_order_key(*keys: str) -> Column:
        return F.min("place").over(Window.partitionBy(*keys).orderBy("_load"))

    return (
        history.groupBy("customer_id", "country", "_load")
        .agg(F.min(event_order_key()).alias("place"))
        .transform(deal_by, ["customer_id", "country"], n_rows)
        .withColumn("first_in_country", running_min_order_key("customer_id", "country"))
        .filter("place = first_in_country")
        .withColumn("first_of_all", running_min_order_key("customer_id"))
        .filter("place > first_of_all")
        .select("place.transaction_id", lit(1).alias("is_new_country"))
    )


def _steps(cells: DataFrame) -> DataFrame:
    """Compute row count (``_rows``) and active country (``_countries``) deltas per second and load.

    A country is active from midnight until its previous day's rows leave the window, and again from
    its first row of the day. That leaves one inactive gap, initially the whole day. In load order,
    each row of ``cells`` can only shrink the gap, and adds 1 over the interval it removes.
    """
    second = col(SECOND)
    midnight = col("_day") * DAY
    expires_at = when(second < midnight, second + DAY + 1)
    resumes_at = when(second >= midnight, second)
    load_window = Window.partitionBy(*_CUSTOMER_DAY, "country").orderBy("_load", SECOND)

    def get_gap_bounds(lag_rows: int) -> tuple[Column, Column]:
        frame = load_window.rowsBetween(Window.unboundedPreceding, -lag_rows)
        start = coalesce(F.max(expires_at).over(frame), midnight)
        return start, greatest(
            start, coalesce(F.min(resumes_at).over(frame), midnight + DAY)
        )

    def build_delta(event_second: Column, rows: Column | int, countries: int) -> Column:
        country_delta = when(isnotnull("country"), countries).alias("_countries")
        return struct(
            event_second.alias(SECOND), lit(rows).alias("_rows"), country_delta
        )

    (old_start, old_end), (new_start, new_end) = get_gap_bounds(1), get_gap_bounds(0)
    deltas = array(
        build_delta(second, col("count"), 0),
        build_delta(old_start, 0, +1),
        build_delta(new_start, 0, -1),
        build_delta(new_end, 0, +1),
        build_delta(old_end, 0, -1),
    )
    return (
        cells.withColumn("steps", deltas)
        .select(*_CUSTOMER_DAY, "_load", inline("steps"))
        .filter(second < midnight + DAY)
        .groupBy(*_MOMENT)
        .agg(F.sum("_rows").alias("_rows"), F.sum("_countries").alias("_countries"))
        .filter("_rows > 0 OR _countries != 0")
    )


def _sum_deltas_as_of_load(deltas: DataFrame) -> DataFrame:
    """Compute the three counts per second and load from the deltas of that load and earlier ones.

    ``_turn`` numbers the loads within a day. At level 0 a block is one load, which contributes to
    itself. At each higher level, blocks double in size and the first half contributes to the second.
    """
    day_window = Window.partitionBy(*_CUSTOMER_DAY).orderBy("_load")
    full_day_frame = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = col("_level")
    block_half = getbit("_turn", greatest(level - 1, lit(0)))
    is_source = (level == 0) | (block_half == 0)
    is_target = (level == 0) | (block_half == 1)

    block_keys = [*_CUSTOMER_DAY, "_level", "_block"]
    row_delta = when(is_source, col("_rows"))
    country_delta = when(is_source, col("_countries"))
    counts = {
        "transaction_count_1h": trailing_sum(row_delta, HOUR, block_keys),
        "transaction_count_24h": trailing_sum(row_delta, DAY, block_keys),
        "distinct_countries_24h": lagged_cumulative_sum(country_delta, 0, block_keys),
    }
    return (
        deltas.withColumn("_turn", dense_rank().over(day_window) - 1)
        .withColumn(
            "_top_level",
            ceil(log2(F.max("_turn").over(full_day_frame) + 1)).cast("int"),
        )
        .withColumn("_level", explode(sequence(lit(0), "_top_level")))
        .withColumn("_block", expr("shiftright(_turn, _level)"))
        .withColumns(counts)
        .filter(is_target & (col("_rows") > 0) & (col(SECOND) >= col("_day") * DAY))
        .groupBy(*_MOMENT)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("distinct_countries_24h", col("distinct_countries_24h").cast("int"))
    )
