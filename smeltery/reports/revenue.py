"""Revenue reports by day, payment method, city and table version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import (
    add_totals,
    difference,
    exact_total,
    money_total,
    round_total,
    total_to_double,
)
from smeltery.functions.text import normalize_upper
from smeltery.functions.times import utc_date
from smeltery.models import sheets, users
from smeltery.models.orders import (
    clean_orders,
    customer,
    delivered_amount,
    latest_orders,
)
from smeltery.operators.changelog import Version, read_two_versions
from smeltery.operators.combine import null_safe_join
from smeltery.operators.dedup import dedup_earliest, dedup_latest, top_per_key
from smeltery.session import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_category_revenue(bronze: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by category and UTC order date, with rolling 7-day revenue."""
    daily_df = (
        clean_orders(latest_orders(bronze))
        .where(F.isnotnull("order_timestamp"))
        .groupBy(utc_date("order_timestamp").alias("order_date"), "category")
        .agg(
            F.count("*").alias("total_orders"),
            exact_total(delivered_amount()).alias("revenue"),
        )
    )
    # Each window partition has one row per calendar day, regardless of order volume.
    window_7d = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.withColumns(
        {
            "revenue": round_total("revenue"),
            "revenue_7d": round_total(add_totals("revenue", window_7d)),
        }
    )


def revenue_subtotals(bronze: DataFrame) -> DataFrame:
    """Build a cube of orders, distinct customers and revenue by category and payment method."""
    orders_df = clean_orders(latest_orders(bronze)).select(
        "category",
        "payment_method",
        customer().alias("customer"),
        delivered_amount().alias("amount"),
    )
    # Materialize so the separate sum and customer aggregations don't each deduplicate bronze.
    orders_df = materialize(orders_df, "subtotal-orders")
    # Index by grouping_id, which sets one bit for each column excluded from the grouping.
    grain = F.lit(["both", "category", "payment", "total"])[F.grouping_id()]
    cube_df = orders_df.cube("category", "payment_method").agg(
        grain.alias("grain"),
        F.count("*").alias("total_orders"),
        money_total("amount").alias("revenue"),
    )
    join_keys = ["grain", "category", "payment_method"]
    subtotals_df = null_safe_join(
        cube_df, _count_distinct_customers_by_grain(orders_df), join_keys
    )
    return subtotals_df.select(*join_keys, "total_orders", "customers", "revenue")


def _count_distinct_customers_by_grain(orders_df: DataFrame) -> DataFrame:
    """Count distinct customers per group at each grain.

    A distinct count in the cube would shuffle each order's customer once per grain. Instead, each
    task shuffles a customer once, along with their set of (category, payment method) pairs.
    """

    def group_key(
        grain: str, category: Column | None = None, payment: Column | None = None
    ) -> Column:
        values = {"grain": grain, "category": category, "payment_method": payment}
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    pairs = F.collect_set(F.struct("category", "payment_method"))
    group_keys = F.concat(
        F.transform(
            pairs, lambda pair: group_key("both", pair.category, pair.payment_method)
        ),
        F.transform(
            F.array_distinct(pairs.category),
            lambda c: group_key("category", category=c),
        ),
        F.transform(
            F.array_distinct(pairs.payment_method),
            lambda p: group_key("payment", payment=p),
        ),
        F.array(group_key("total")),
    )
    return (
        orders_df.groupBy("customer")
        .agg(group_keys.alias("groups"))
        .select("customer", F.inline("groups"))
        .groupBy("grain", "category", "payment_method")
        .agg(F.count("customer").alias("customers"))
    )


def order_value_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of delivered order amounts per category.

    Each quantile is an observed amount, with a relative rank error of at most 1/``accuracy``.
    """
    quantiles = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        clean_orders(latest_orders(bronze))
        .where(F.isnotnull(delivered_amount()))
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def top_cities_by_sales(sheet_rows_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top cities by sales in each category, with their share of the category total."""
    city_sales_df = sheets.sales_sums(sheets.silver_sheet_orders(sheet_rows_df))
    # Each window partition has only one row per city.
    category_sales = total_to_double(
        add_totals("sales", Window.partitionBy("category"))
    )
    city_sales_df = city_sales_df.withColumns(
        {"all_sales": category_sales, "city_sales": round_total("sales")}
    )
    known_cities_df = city_sales_df.where(F.col("city") != "")
    top_df = top_per_key(
        known_cities_df,
        ["category"],
        [F.desc("city_sales"), "city"],
        limit,
        "city_rank",
    )
    return top_df.select(
        "category",
        "city_rank",
        "city",
        F.col("orders").alias("city_orders"),
        "city_sales",
        F.try_divide("city_sales", "all_sales").alias("sales_share"),
    )


def revenue_by_user_city(bronze: DataFrame, raw_users_df: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by user city, joining orders to users on email.

    If several users share an email, the lowest user ID is used. Both sides are reduced to one row
    per email before the join, so marketplace addresses and shared placeholders cause no skew.
    """
    email_totals_df = (
        latest_orders(bronze)
        .groupBy(customer().alias("email_address"))
        .agg(
            F.count("*").alias("orders"),
            exact_total(delivered_amount()).alias("revenue"),
        )
    )
    users_df = users.clean_users(
        users.get_latest_users(raw_users_df.where(users.has_valid_id()))
    ).where(F.col("email_address").contains("@"))
    deduped_users_df = dedup_earliest(users_df, ["email_address"], ["user_id"])
    return (
        email_totals_df.join(deduped_users_df, "email_address", "left")
        .groupBy(F.isnotnull("user_id").alias("matched"), "city")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("user_id").alias("buyers"),
            round_total(add_totals("revenue")).alias("revenue"),
        )
    )


def restate_kpis(
    order_log_df: DataFrame,
    old_version: Version,
    new_version: Version | None = None,
    tie_break: str = "row_id",
) -> DataFrame:
    """Compute orders and revenue per category at two table versions, plus the revenue change.

    ``tie_break`` names the column that breaks ties between an order's rows on ``ingested_at``.
    """
    version_flags = F.array(
        F.when(F.col("in_old"), False), F.when(F.col("in_new"), True)
    )
    versioned_df = (
        read_two_versions(order_log_df, old_version, new_version)
        .withColumn("is_new", F.explode(version_flags))
        .where(F.isnotnull("is_new"))
    )
    is_new = F.col("is_new")
    old_revenue = exact_total(F.when(~is_new, delivered_amount()))
    new_revenue = exact_total(F.when(is_new, delivered_amount()))
    return (
        dedup_latest(versioned_df, ["is_new", "order_id"], ["ingested_at", tie_break])
        .groupBy(normalize_upper("category").alias("category"))
        .agg(
            F.count_if(~is_new).alias("old_orders"),
            F.count_if(is_new).alias("new_orders"),
            round_total(old_revenue).alias("old_revenue"),
            round_total(new_revenue).alias("new_revenue"),
            round_total(difference(new_revenue, old_revenue)).alias("revenue_change"),
        )
    )


def compare_categories(order_log_df: DataFrame, old_version: Version) -> DataFrame:
    """Compare row counts and amounts per raw category at ``old_version`` and the latest version."""
    return (
        read_two_versions(order_log_df, old_version)
        .groupBy("category")
        .agg(
            F.count_if("in_old").alias("rows_before"),
            F.count_if("in_new").alias("rows_after"),
            money_total(F.when(F.col("in_old"), F.col("amount"))).alias(
                "amount_before"
            ),
            money_total(F.when(F.col("in_new"), F.col("amount"))).alias("amount_after"),
        )
    )
