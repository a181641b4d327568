"""Gold data marts that are fully rebuilt from bronze orders."""

from pyspark.sql import DataFrame

from smeltery.learning.forecast import category_revenue_forecast
from smeltery.reports import customers, revenue
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

# Marts read from bronze because silver lacks the customer address and ingestion timestamps.
MARTS = {
    "daily_category_revenue": revenue.daily_category_revenue,
    "revenue_subtotals": revenue.revenue_subtotals,
    "order_value_quantiles": revenue.order_value_quantiles,
    "category_revenue_forecast": category_revenue_forecast,
    "customer_order_summary": customers.customer_order_summary,
    "customer_revenue_ranking": customers.customer_revenue_ranking,
    "daily_customer_sketches": customers.daily_customer_sketches,
}


def publish_mart(lake: Lake, name: str, bronze: DataFrame) -> DataFrame:
    """Rebuild and return the named gold table."""
    return lake.replace(Table("gold", name), MARTS[name](bronze))
