"""Registry of the reports that can be run by name on a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs import audit, corrections, gold, quarantine, replay
from gaugelake.plans.climate import (
    countries,
    extremes,
    hazards,
    indices,
    maps,
    seasons,
    summaries,
    trends,
)
from gaugelake.plans.estimates import distributions, stations
from gaugelake.plans.feed import deliveries, duplicates, profile, volume
from gaugelake.plans.models import (
    breaks,
    forecast,
    homogenisation,
    network_effects,
    normals,
    screening,
    zones,
)
from gaugelake.plans.network import proximity, records, register
from gaugelake.plans.quality import gap_fill, neighbour_check, repeats, sensors
from gaugelake.streaming import ingest, monitoring, precipitation, readings

Report = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, tuple[Report, ...]] = {
    "tables": (
        gold.gold_annual_temperature_trends,
        gold.gold_monthly_precipitation,
        gold.gold_station_coverage,
        audit.cleaning_audit,
        quarantine.rejected_line_quarantine,
        corrections.silver_correction_upsert,
        replay.run_request_replay,
    ),
    "feed": (
        deliveries.misrouted_file_report,
        duplicates.duplicate_file_report,
        deliveries.delivery_diff,
        deliveries.arrival_delay_profile,
        profile.bronze_column_profile,
        profile.qc_failure_rates,
        volume.monthly_volume_check,
    ),
    "quality": (
        repeats.repeated_observations,
        repeats.gold_mean_bias,
        sensors.implausible_values,
        sensors.stuck_sensor_runs,
        neighbour_check.neighbour_outliers,
        gap_fill.temperature_gap_fill,
    ),
    "network": (
        register.station_registry_check,
        register.station_id_repairs,
        records.station_completeness,
        records.station_reporting_gaps,
        records.station_network_churn,
        proximity.nearest_stations,
        proximity.station_proximity_groups,
    ),
    "climate": (
        summaries.station_daily_table,
        summaries.station_monthly_summary,
        countries.country_annual_temperature,
        countries.precipitation_rollup,
        trends.temperature_trend_statistics,
        trends.station_monthly_anomalies,
        trends.station_warming_trends,
        maps.area_weighted_anomaly,
        maps.gridded_temperature_field,
        extremes.extreme_days_top,
        extremes.record_breaking_days,
        extremes.heat_waves,
        indices.annual_precipitation_indices,
        indices.annual_temperature_indices,
        seasons.snow_seasons,
        seasons.frost_free_seasons,
        hazards.drought_index,
        hazards.rainfall_return_levels,
    ),
    "estimates": (
        stations.approx_station_coverage,
        stations.approx_rolling_active_stations,
        distributions.approx_value_percentiles,
        distributions.approx_heavy_stations,
    ),
    "models": (
        normals.clipped_normals,
        normals.seasonal_cycle_fit,
        network_effects.network_adjusted_temperature,
        breaks.temperature_break_points,
        homogenisation.homogenised_temperature,
        zones.climate_zones,
        forecast.next_day_tmax_forecast,
        screening.qc_failure_model,
    ),
    "streams": (
        ingest.stream_distinct_observations,
        monitoring.stream_arrival_quality,
        monitoring.stream_record_alerts,
        precipitation.stream_gold_precipitation,
        precipitation.stream_wet_spells,
        readings.stream_station_latest,
        readings.stream_temperature_pairs,
    ),
}

REPORTS = {report.__name__: report for reports in TOPICS.values() for report in reports}

# Streaming reports also take a ``work_path``, which they use to resume from the previous run.
STREAMS = {stream.__name__: stream for stream in TOPICS["streams"]}
