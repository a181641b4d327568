"""Alert on accounts with a burst of denied access requests in a short time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.access.rules import decide
from smeltery.functions.times import MICROS_PER_SECOND
from smeltery.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, columns
from smeltery.tables.incremental import UpsertTable, DeduplicatedTable, TotalsTable
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

_DECISION_SCHEMA = columns(
    request_id=BIGINT, requested_at=TIMESTAMP, user_name=STRING, allowed=BOOLEAN
)
_WINDOW_KEYS = ["window_start", "user_name"]
_COUNTS_SCHEMA = columns(
    user_name=STRING, window_start=TIMESTAMP, denied_requests=BIGINT, requests=BIGINT
)

DECISIONS = Table("audit", "live_decisions", _DECISION_SCHEMA)
REQUEST_COUNTS = Table("audit", "live_request_counts", _COUNTS_SCHEMA)
ALERTS = Table("audit", "denial_alerts", _COUNTS_SCHEMA)


class DenialBurstDetector:
    """Maintains one alert per account and tumbling window with at least ``min_denials`` denials.

    Requests are deduplicated, and a late-arriving request updates the alert for its window.
    """

    def __init__(self, lake: Lake, window_seconds: int = 600, min_denials: int = 5):
        self._window_micros = window_seconds * MICROS_PER_SECOND
        self._min_denials = min_denials
        self.decisions = DeduplicatedTable(lake, DECISIONS, "request_id")
        self.counts = TotalsTable(lake, REQUEST_COUNTS, _WINDOW_KEYS, "requests")
        # A window's request count only increases, so the highest count marks the latest alert.
        self.alerts = UpsertTable(lake, ALERTS, _WINDOW_KEYS, ["requests"])

    def apply(self, batch_name: str, requests_df: DataFrame, rules: DataFrame) -> None:
        decisions_df = self.decisions.add(batch_name, decide(requests_df, rules))
        micros = F.unix_micros("requested_at")
        window_start = F.timestamp_micros(
            micros - F.pmod(micros, F.lit(self._window_micros))
        )
        counts_df = decisions_df.groupBy(
            "user_name", window_start.alias("window_start")
        ).agg(
            F.count_if(~F.col("allowed")).alias("denied_requests"),
            F.count("*").alias("requests"),
        )
        self.counts.adjust(batch_name, counts_df)
        totals_df = self.counts.read_touched_by(batch_name)
        self.alerts.merge(
            batch_name, totals_df.where(F.col("denied_requests") >= self._min_denials)
        )
