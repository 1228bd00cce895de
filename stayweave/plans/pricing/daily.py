"""Price time series per listing.

Raw crawls are first deduplicated to one row per listing and night, in tasks of bounded size. Downstream
window partitions therefore hold at most one row per calendar night, regardless of crawl frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import price_key
from stayweave.operators.joins import salted_join, estimate_task_count
from stayweave.operators.percentiles import exact_percentiles
from stayweave.plans.prepare.enrich import valid_prices
from stayweave.plans.prepare.locate import latest_crawl_first
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize
from stayweave.sources.store import TableLayout, Store

DAILY_PRICES = TableLayout("daily_prices", ["price_key"])

LISTING_NIGHT_KEY = [*LISTING_KEY, "price_date"]

_DAYS_PER_WEEK = 7

# Default input partition size (128 MiB) divided by the target size per task (4 MiB).
_SALTS_PER_PARTITION = 32

# 2^14 HyperLogLog registers estimate a distinct count to within about 0.8%.
_SKETCH_BITS = 14


def daily_prices(prices: DataFrame) -> DataFrame:
    """Return the latest ``price`` (lowest on a tie) and ``n_crawls`` per listing and night.

    Selecting the latest crawl requires a sort, so the partition count scales with the input file size.
    The first aggregation is salted by input partition and crawl time, which spreads a skewed key even if
    all its rows are in one file. The result is partitioned by listing, so downstream per-listing windows
    and aggregations need no further shuffle.
    """
    n_tasks = estimate_task_count(prices)
    salt = F.pmod(F.xxhash64("crawled_at"), F.lit(_SALTS_PER_PARTITION))
    salted_prices = valid_prices(prices).withColumn(
        "_part", F.spark_partition_id() + salt
    )
    latest_crawl = F.min(F.struct(latest_crawl_first(), "final_amount_min"))
    return (
        salted_prices.repartition(n_tasks, *LISTING_NIGHT_KEY, "_part")
        .groupBy(*LISTING_NIGHT_KEY, "_part")
        .agg(latest_crawl.alias("latest"), F.count("*").alias("n_crawls"))
        .repartition(n_tasks, *LISTING_KEY)
        .groupBy(LISTING_NIGHT_KEY)
        .agg(
            F.expr("min(latest).final_amount_min AS price"),
            F.expr("nvl(sum(n_crawls), 0) AS n_crawls"),
        )
    )


def with_price_key(df: DataFrame) -> DataFrame:
    """Prepend the ``price_key`` column, the primary key of the daily prices table."""
    key = price_key("domain_hotel_id", "domain_id", "price_date")
    return df.select(key.alias("price_key"), "*")


def upsert_daily_prices(prices: DataFrame, store: Store) -> DataFrame:
    """Upsert the nights in ``prices``, without rewriting the other nights, and return the table."""
    return store[DAILY_PRICES].patch(with_price_key(daily_prices(prices))).read()


def price_quotes(prices: DataFrame) -> DataFrame:
    """Return the lowest ``price`` across all nights per listing and crawl timestamp (``priced_at``)."""
    by_crawl_time = valid_prices(prices).groupBy(
        *LISTING_KEY, F.col("crawled_at").alias("priced_at")
    )
    return by_crawl_time.agg(F.min("final_amount_min").alias("price"))


def compute_median_prices(prices: DataFrame) -> DataFrame:
    """Return the median of each listing's daily prices as ``typical_price``."""
    return (
        daily_prices(prices)
        .groupBy(LISTING_KEY)
        .agg(F.median("price").alias("typical_price"))
    )


def build_constant_price_periods(daily: DataFrame) -> DataFrame:
    """Collapse daily prices into constant-price periods, each with its ratio to the previous price."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("price_date")
    period_id = F.count_if(F.col("price") != F.col("previous")).over(listing_window)
    return (
        daily.withColumn("previous", F.lag("price").over(listing_window))
        .withColumn("period", period_id)
        .groupBy(*LISTING_KEY, "period")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            F.count("*").alias("n_nights"),
            F.min("price").alias("price"),
            F.expr("max(price / nullif(previous, price)) AS change_ratio"),
        )
        .drop("period")
    )


def build_price_calendar(prices: DataFrame) -> DataFrame:
    """Forward-fill daily prices for up to one refresh interval and add a 7-day rolling mean.

    The previous six daily prices, the most a 7-day window can need, are attached to each row before it is
    exploded. The windows therefore reuse the existing sort order, and the filled rows are never sorted.
    """
    max_price_date = valid_prices(prices).select(F.max("price_date")).scalar()
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("price_date")
    valid_until = F.coalesce(
        F.date_sub(F.lead("price_date").over(listing_window), 1), max_price_date
    )
    max_age_days = F.least(
        F.datediff(valid_until, "price_date"), F.lit(rules.REFRESH_INTERVAL.days)
    )
    lag_columns = {
        f"held_{offset}": F.lag("held", offset).over(listing_window)
        for offset in range(_DAYS_PER_WEEK - 1, 0, -1)
    }
    current_prices = F.array_repeat(
        "price", F.least(F.col("age_days") + 1, F.lit(_DAYS_PER_WEEK))
    )
    rolling_mean = F.aggregate(
        "week", F.lit(0.0), lambda acc, price: acc + price
    ) / F.size("week")
    return (
        daily_prices(prices)
        .withColumn(
            "held", F.struct("price_date", "price", max_age_days.alias("oldest"))
        )
        .withColumns(lag_columns)
        .selectExpr("*", "explode(sequence(0, held.oldest)) AS age_days")
        .withColumn("price_date", F.date_add("price_date", "age_days"))
        .withColumn(
            "week",
            F.concat(
                *(_repeat_price_per_night(F.col(name)) for name in lag_columns),
                current_prices,
            ),
        )
        .select(*LISTING_NIGHT_KEY, "price", "age_days", rolling_mean.alias("mean_7d"))
    )


def find_price_outliers(
    prices: DataFrame, factor: float = 10, min_rows: int = 5
) -> DataFrame:
    """Return the amounts that are more than ``factor`` times above or below their listing's median.

    A listing can only have an outlier if its max/min ratio exceeds ``factor``, so the exact median,
    which requires a sort, is computed only for those few candidates.
    """
    amounts = valid_prices(prices).select(
        *LISTING_KEY, F.col("final_amount_min").alias("amount")
    )
    is_candidate = (F.count("*") >= min_rows) & (
        F.max("amount") > F.min("amount") * factor
    )
    candidates = (
        amounts.groupBy(LISTING_KEY).agg(is_candidate.alias("suspect")).where("suspect")
    )
    amount_counts = materialize(
        salted_join(amounts, candidates.select(LISTING_KEY), LISTING_KEY, "semi")
        .groupBy(*LISTING_KEY, "amount")
        .agg(F.count("*").alias("n_rows"))
    )
    medians = exact_percentiles(
        amount_counts, LISTING_KEY, "amount", "n_rows", median_price=0.5
    )
    amount = F.col("amount")
    median = F.col("median_price")
    direction = F.when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        salted_join(amount_counts, medians, LISTING_KEY)
        .select(*LISTING_KEY, amount, median, direction.alias("direction"), "n_rows")
        .where("direction IS NOT NULL")
    )


def estimate_crawl_coverage(prices: DataFrame) -> DataFrame:
    """Estimate each provider's distinct count of priced listings per night and trailing week.

    The weekly estimate merges the nightly HyperLogLog sketches, so the prices are scanned only once.
    """
    nightly_sketches = (
        valid_prices(prices)
        .groupBy("domain_id", "price_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("domain_hotel_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    provider_window = Window.partitionBy("domain_id").orderBy(F.unix_date("price_date"))
    weekly_sketch = F.hll_union_agg("sketch").over(
        provider_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return nightly_sketches.withColumns(
        {
            "listings_1d": F.hll_sketch_estimate("sketch"),
            "listings_7d": F.hll_sketch_estimate(weekly_sketch),
        }
    ).drop("sketch")


def _repeat_price_per_night(lagged: Column) -> Column:
    """Repeat a lagged price once for each night it covers in the week ending on ``price_date``."""
    days_into_window = (
        F.datediff(lagged["price_date"], "price_date")
        + lagged["oldest"]
        + _DAYS_PER_WEEK
    )
    return F.array_repeat(
        lagged["price"], F.least(F.zeroifnull(days_into_window), lagged["oldest"] + 1)
    )
