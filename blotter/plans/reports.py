"""Reports: a main table plus the side tables an analyst reads with it.

Each report first counts its incidents into a far smaller table, which all
of its tables are derived from.  :func:`save_report` stores them in a
namespace, one table each.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import base as B
from blotter.operators import forecast as FC
from blotter.operators import outcomes as O
from blotter.operators import ranking as R
from blotter.operators import severity as S
from blotter.session import cut_lineage
from blotter.sources.store import IncidentStore


@dataclass(frozen=True)
class SeverityReport:
    """Severe and moderate counts per reported type, with their inputs."""

    table: DataFrame
    counts: DataFrame
    breakdown: DataFrame


@dataclass(frozen=True)
class ArrestHistoryReport:
    """Arrest shares per year, overall, and the yearly arrest rate."""

    table: DataFrame
    overall: DataFrame
    rate: DataFrame


@dataclass(frozen=True)
class ForecastReport:
    """The forecast with its parts, the monthly series and the top lists."""

    table: DataFrame
    series: DataFrame
    top_types: DataFrame
    top_locations: DataFrame


def severity_report(base: DataFrame, breakdown_type: str = "assault", breakdown_rows: int = 200) -> SeverityReport:
    """Label major incidents by rule; count each label for the reported types."""
    incidents = B.severity_input(base).groupBy("crimetype", "description").agg(F.count(F.lit(1)).alias("incidents"))
    incidents = cut_lineage(incidents)
    counts = S.severity_counts(S.classify_severity(incidents), counted="incidents")
    return SeverityReport(
        table=S.severity_pivot(counts),
        counts=counts,
        breakdown=S.description_breakdown(incidents, breakdown_type, breakdown_rows, counted="incidents"),
    )


def arrest_history_report(master: DataFrame) -> ArrestHistoryReport:
    """Arrest shares per year over the master, with the overall share and yearly rate."""
    outcomes = cut_lineage(master.groupBy("year", "arrest").agg(F.count(F.lit(1)).alias("incidents")))
    return ArrestHistoryReport(
        table=O.arrest_share_by_year(outcomes, counted="incidents"),
        overall=O.arrest_share(outcomes, counted="incidents"),
        rate=O.arrest_rate_by_year(outcomes, counted="incidents"),
    )


def forecast_report(master: DataFrame, periods: int = 365, step: str = "day", method: str = "linear",
                    top: int = 15) -> ForecastReport:
    """Top types and places, the monthly series and a forecast with trend and season.

    ``method`` 'linear' uses the aggregate-only model; 'changepoint' the
    hinge-and-Fourier model fitted per series with pandas.
    """
    month = F.trunc("occurrence_date", "month").alias("occurrence_date")
    incidents = master.groupBy(month, "crimetype", "location_description").agg(F.count(F.lit(1)).alias("incidents"))
    incidents = cut_lineage(incidents)
    series = FC.monthly_series(incidents, counted="incidents")
    if method == "linear":
        table = FC.forecast_table(FC.forecast_fit(series), FC.forecast_horizon(series, periods, step), series)
    elif method == "changepoint":
        keys = FC.series_keys(series)
        table = FC.forecast_predict_changepoint(series, periods, step).join(
            series, on=keys + ["ds"], how="left"
        )
    else:
        raise ValueError(f"method must be 'linear' or 'changepoint', not {method!r}")
    return ForecastReport(table=table, series=series, top_types=R.top_types(incidents, top, "incidents"),
                          top_locations=R.top_locations(incidents, top, "incidents"))


def save_report(store: IncidentStore, prefix: str, report) -> list[str]:
    """Store every table of a report as ``<prefix>_<part>``; returns the names."""
    names = []
    for f in fields(report):
        name = f"{prefix}_{f.name}"
        store.write(name, getattr(report, f.name))
        names.append(name)
    return names
