"""Recover the late-arriving and misrouted reports that monthly loads drop."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.operators.cleaning import READING_KEY
from gaugelake.operators.landing import (
    ARRIVAL_ORDER,
    is_first_delivery,
    parse_landing_lines,
)
from gaugelake.operators.series import MONTH_KEY, is_day_bit_set, aggregate_day_bitmasks
from gaugelake.periods import Month, YearRange
from gaugelake.schemas import SILVER
from gaugelake.sinks.lakehouse import silver_table
from gaugelake.sinks.scratch import cached, materialize
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS

log = logging.getLogger(__name__)


class RecoveryResult(NamedTuple):
    """The rows added to Silver, each with its source ``folder``, and the affected months."""

    added_rows: DataFrame
    changed_months: list[Month]

    def __str__(self) -> str:
        return f"late rows added to: {', '.join(map(str, self.changed_months)) or 'no month'}"


def recover_late_rows(
    landing_lines: DataFrame, silver_path: str, years: YearRange | None = None
) -> RecoveryResult:
    """Append clean reports that landed in another month's folder to the correct Silver partition.

    Only the earliest arrival per station, day and element is inserted, and only if that key is not
    in Silver. Existing files are never modified, so reruns and restarts are idempotent. Pass
    ``changed_months`` to ``update_gold`` afterwards. By default, reports from all years to date
    are included.

    A month that has only recovered rows does not count as loaded. Its monthly run still executes
    and overwrites them, so rerun the recovery afterwards.
    """
    silver = silver_table(landing_lines.sparkSession, silver_path)
    silver.recover()
    with cached(
        _get_earliest_late_rows(landing_lines, years or YearRange.to_date())
    ) as late_rows:
        day_bitmasks = aggregate_day_bitmasks(
            silver.read(silver.partitions_of(late_rows)), MONTH_KEY
        )
        is_missing = ~is_day_bit_set(F.coalesce("day_bits", F.lit(0)))
        missing_rows = late_rows.join(day_bitmasks, list(MONTH_KEY), "left").where(
            is_missing
        )
        added_rows = materialize(missing_rows.select(*SILVER.names, "folder"))
    changed_partitions = silver.partitions_of(added_rows)
    if unloaded_partitions := set(changed_partitions) - silver.loaded(
        changed_partitions
    ):
        silver.journal.doubt(unloaded_partitions)
    silver.append(added_rows)
    result = RecoveryResult(
        added_rows, [Month(*partition) for partition in changed_partitions]
    )
    log.info("%s", result)
    return result


def _get_earliest_late_rows(landing_lines: DataFrame, years: YearRange) -> DataFrame:
    is_late = rules.is_clean() & rules.has_station() & ~rules.in_own_folder()
    report = F.struct(
        *ARRIVAL_ORDER, "value", "m_flag", "q_flag", "s_flag", "obs_time", "folder"
    )
    return (
        parse_landing_lines(landing_lines)
        .where(is_first_delivery() & is_late & rules.in_years(years))
        .groupBy(*READING_KEY, *MONTH_PARTITION_COLUMNS)
        .agg(F.min(report).alias("first"))
        .select(*READING_KEY, *MONTH_PARTITION_COLUMNS, rules.country_code(), "first.*")
    )
