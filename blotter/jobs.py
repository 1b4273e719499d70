"""Runnable jobs: each reads a folder of input tables and returns one result.

Jobs that store tables keep them in a catalog database of their own under
the session's warehouse folder, so jobs can run in any order without one
emptying or merging tables another job's result still reads.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
``incident_reports.parquet`` (and, where named, ``incident_updates.parquet``
and ``crime_codes.parquet``), and returns a lazy DataFrame.  They are thin:
the work is in :mod:`blotter.operators`, :mod:`blotter.plans` and
:mod:`blotter.streaming`, which take DataFrames and parameters.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import base as B
from blotter.operators import cleaning as C
from blotter.operators import approx as X
from blotter.operators import areas as AR
from blotter.operators import counts as K
from blotter.operators import density as DN
from blotter.operators import forecast as FC
from blotter.operators import identities as ID
from blotter.operators import levels as LV
from blotter.operators import matching as MT
from blotter.operators import merge as MG
from blotter.operators import model as ML
from blotter.operators import offences as OF
from blotter.operators import outcomes as O
from blotter.operators import patterns as P
from blotter.operators import quality as Q
from blotter.operators import ranking as R
from blotter.operators import scans as SC
from blotter.operators import severity as S
from blotter.operators import slices as L
from blotter.operators import spatial as G
from blotter.operators import trends as Y
from blotter.plans import changes as PC
from blotter.plans import master as PM
from blotter.plans import reports as RP
from blotter.plans import summaries as PS
from blotter.plans.versions import add_feed, current_incidents, store_version_history
from blotter.schema import MASTER_COLUMNS
from blotter.session import cut_lineage, store_rows
from blotter.sources import csv as CSV
from blotter.sources.store import MASTER_TABLE, IncidentStore
from blotter.sources.tables import crime_codes, incident_reports, incident_updates, read_input


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned master table built from the raw export."""
    return C.clean_incidents(incident_reports(spark, data_dir))


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis base built from the raw export."""
    return B.analysis_base(master(spark, data_dir))


# Cleaning steps -------------------------------------------------------------


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export to the cleaned, deduplicated master table."""
    return master(spark, data_dir)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with id, casenumber and location_description all present."""
    return C.require_columns(incident_reports(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw report per id, then per case number."""
    return C.deduplicate(C.require_columns(incident_reports(spark, data_dir)))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's id, text time and parsed occurrence time."""
    raw = C.add_time_fields(incident_reports(spark, data_dir))
    return raw.select("id", "date1", "occurrence_date")


def clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's occurrence time and its 1-12 clock hour."""
    return C.add_time_fields(incident_reports(spark, data_dir)).select("id", "occurrence_date", "hour")


def half_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's occurrence time and AM/PM."""
    return C.add_time_fields(incident_reports(spark, data_dir)).select("id", "occurrence_date", "am_pm")


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's occurrence time and calendar month."""
    return C.add_time_fields(incident_reports(spark, data_dir)).select("id", "occurrence_date", "month")


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with time fields derived and raw-only columns removed."""
    return C.drop_unused_columns(incident_reports(spark, data_dir))


def trim_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed text, lower-cased labels."""
    return C.trim_lower(C.drop_unused_columns(incident_reports(spark, data_dir)))


def underscore_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, lower-cased labels with spaces as underscores."""
    return C.underscore_spaces(C.trim_lower(C.drop_unused_columns(incident_reports(spark, data_dir))))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the reason, stored beside the master."""
    return PM.store_rejects(_store(spark, "incidents", data_dir), incident_reports(spark, data_dir))


# Base and extracts ----------------------------------------------------------


def flag_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows flagged major or not."""
    return B.flag_major(master(spark, data_dir))


def analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with a readable time, flagged major or not."""
    return base(spark, data_dir)


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map extract of major incidents from 2010 on."""
    return B.geo_points(base(spark, data_dir))


def severity_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major incidents with the fields the severity rules need."""
    return B.severity_input(base(spark, data_dir))


# Counts ---------------------------------------------------------------------


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per crime type."""
    return K.count_by_type(base(spark, data_dir))


def count_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year and crime type."""
    return K.count_by_year_type(base(spark, data_dir))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per kind of place."""
    return K.count_by_location(base(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per clock hour and half-day."""
    return K.count_by_hour(base(spark, data_dir))


def count_by_hour_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major incidents per clock hour, half-day and type."""
    return K.count_by_hour_major(base(spark, data_dir))


def count_by_month_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major incidents per year, month and type, 2010-2018."""
    return K.count_by_month_major(base(spark, data_dir))


def ward_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per ward and arrest outcome."""
    return K.ward_arrest_counts(base(spark, data_dir))


def district_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and arrest outcome."""
    return K.district_arrest_counts(base(spark, data_dir))


def communityarea_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per community area and arrest outcome."""
    return K.communityarea_arrest_counts(base(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly totals of major incidents per year, 2010-2018."""
    return K.monthly_totals(K.count_by_month_major(base(spark, data_dir)))


# Outcomes -------------------------------------------------------------------


def ward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and total incidents per ward."""
    return O.ward_totals(K.ward_arrest_counts(base(spark, data_dir)))


def district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and total incidents per district."""
    return O.district_totals(K.district_arrest_counts(base(spark, data_dir)))


def communityarea_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and total incidents per community area up to 40."""
    return O.communityarea_totals(K.communityarea_arrest_counts(base(spark, data_dir)))


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and totals for all three area levels in one pass, uncapped."""
    return O.area_totals(base(spark, data_dir))


def area_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and totals per area level, area and year."""
    return O.area_totals_by_year(base(spark, data_dir))


def area_arrest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests and totals per ward, district and community area up to 40."""
    return O.area_arrest_report(base(spark, data_dir))


def arrest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall share of incidents with and without an arrest."""
    return O.arrest_share(master(spark, data_dir))


def arrest_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents with and without an arrest per year."""
    return O.arrest_share_by_year(master(spark, data_dir))


def arrest_rate_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest percentage per crime type and year."""
    return O.arrest_rate_by_type_year(master(spark, data_dir))


def arrest_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of incidents ending in an arrest per year."""
    return O.arrest_rate_by_year(master(spark, data_dir))


# Severity -------------------------------------------------------------------


def classify_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major incidents labelled severe or moderate."""
    return S.classify_severity(B.severity_input(base(spark, data_dir)))


def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe and moderate counts per reported type and year."""
    b = base(spark, data_dir).where("major_crime = 1")
    return S.severity_by_year(S.classify_severity(b))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per severity label for the five reported types."""
    return S.severity_counts(classify_severity(spark, data_dir))


def severity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe and moderate counts side by side per reported type."""
    return S.severity_pivot(severity_counts(spark, data_dir))


def description_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent assault descriptions."""
    return S.description_breakdown(B.severity_input(base(spark, data_dir)))


# Rankings -------------------------------------------------------------------


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent crime types over the master."""
    return R.top_types(master(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent kinds of place over the master."""
    return R.top_locations(master(spark, data_dir))


def type_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of crime types."""
    return R.type_term_weights(K.count_by_type(base(spark, data_dir)))


def location_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of frequent kinds of place."""
    return R.location_term_weights(K.count_by_location(base(spark, data_dir)))


def wordcloud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both word clouds' term weights."""
    return R.wordcloud_report(base(spark, data_dir))


# Slices ---------------------------------------------------------------------


def geo_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theft positions in the latest map year."""
    return L.geo_slice(B.geo_points(base(spark, data_dir)))


def hourly_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning robbery counts by clock hour."""
    return L.hourly_slice(K.count_by_hour_major(base(spark, data_dir)))


def monthly_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly theft counts in 2018."""
    return L.monthly_slice(K.count_by_month_major(base(spark, data_dir)))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picker values: half-days, major types and map years."""
    return L.dimension_values(base(spark, data_dir))


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest year of the map extract."""
    return L.year_bounds(B.geo_points(base(spark, data_dir)))


# Quality, trends, density, approximations -----------------------------------


def validate_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the raw export; warns where they pass the usual limits."""
    checks = cut_lineage(Q.validate_raw_export(incident_reports(spark, data_dir)))
    Q.enforce_thresholds(checks, Q.USUAL_LIMITS, fail=False)
    return checks


def index_offence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly index and other offences by national class, codes repaired."""
    return OF.index_offence_report(deduplicate(spark, data_dir), crime_codes(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported offence codes and whether the dictionary knows them."""
    return Q.unknown_code_audit(incident_reports(spark, data_dir), crime_codes(spark, data_dir))


def year_over_year_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each type's yearly count from the year before."""
    return Y.year_over_year_type_change(K.count_by_year_type(base(spark, data_dir)))


def hotspot_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major incidents per 0.01-degree cell, year and type."""
    return G.hotspot_grid_counts(B.geo_points(base(spark, data_dir)))


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct blocks per district and year."""
    return X.approx_distinct_blocks(base(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles of the feed per crime type."""
    return X.approx_arrival_delay_quantiles(incident_updates(spark, data_dir))


# Storage --------------------------------------------------------------------


def _store(spark: SparkSession, database: str, data_dir: str) -> IncidentStore:
    """A namespace of its own for each job and input folder, so that results of one folder outlive runs on another."""
    return IncidentStore.default(spark, f"{database}_{zlib.crc32(data_dir.encode()):08x}")


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned master, partitioned by year, and read it back."""
    return PM.build_master(_store(spark, "incidents", data_dir), incident_reports(spark, data_dir), keep_rejects=True)


def build_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the master and all derived tables; (table_name, rows) per table."""
    store = _store(spark, "incidents_summaries", data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    return PS.build_summaries(store)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, fill the master, create again; each column with its type and the table's rows."""
    store = IncidentStore.default(spark, f"incidents_created_{uuid.uuid4().hex[:12]}")
    PS.create_tables(store)
    PM.build_master(store, incident_reports(spark, data_dir))
    PS.create_tables(store)
    return store.columns().join(store.row_counts(), "table_name")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored master, read by name after building it."""
    store = _store(spark, "incidents_read", data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    return store.read(MASTER_TABLE, MASTER_COLUMNS)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly type counts under a checked key and read them back."""
    store = _store(spark, "incidents_written", data_dir)
    store.write("crimetype_yearly", K.count_by_year_type(base(spark, data_dir)), key=["year", "crimetype"])
    return store.read("crimetype_yearly", ["year", "crimetype", "count"])


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export type counts as headered CSV and read the folder back typed."""
    result = K.count_by_type(base(spark, data_dir))
    folder = _store(spark, "incidents_exports", data_dir).path("crimetype_csv")
    CSV.write_csv(result, folder)
    return CSV.read_exported_csv(spark, folder, result.schema)


def _built(spark: SparkSession, data_dir: str, database: str) -> IncidentStore:
    store = _store(spark, database, data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    PS.build_summaries(store)
    return store


def truncate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table, empty all but the master; (table_name, rows) after."""
    store = _built(spark, data_dir, "incidents_truncated")
    store.truncate("all")
    return store.row_counts()


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table, drop all but the master; (table_name, rows) of what remains."""
    store = _built(spark, data_dir, "incidents_dropped")
    store.drop("all")
    return store.row_counts()


# Forecasts ------------------------------------------------------------------


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incident counts over the whole master, gaps filled."""
    return FC.monthly_series(master(spark, data_dir))


def monthly_series_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts for every ward and every community area, gaps filled."""
    return FC.monthly_series_by_area(master(spark, data_dir))


def monthly_series_by_type_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts for every crime type and district pair, gaps filled."""
    return FC.monthly_series(master(spark, data_dir), ["crimetype", "district"])


def _series(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Monthly series checkpointed once: fit and horizon both read it.

    A series table holds one row per series and month, so the checkpoint is
    small whatever the incident count.
    """
    return cut_lineage(FC.monthly_series(master(spark, data_dir), list(keys)))


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-plus-season coefficients of the whole-master series."""
    return FC.forecast_fit(monthly_series(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """History dates plus 365 daily dates ahead."""
    return FC.forecast_horizon(_series(spark, data_dir))


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year daily forecast with an 80% band."""
    series = _series(spark, data_dir)
    return FC.forecast_predict(FC.forecast_fit(series), FC.forecast_horizon(series))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and seasonal parts of the one-year forecast."""
    series = _series(spark, data_dir)
    return FC.forecast_components(FC.forecast_fit(series), FC.forecast_horizon(series))


def forecast_fit_changepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-trend and Fourier-season coefficients of the whole-master series."""
    return FC.forecast_fit_changepoint(monthly_series(spark, data_dir))


def forecast_predict_changepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year daily forecast of the whole-master series by the changepoint model."""
    return FC.forecast_predict_changepoint(monthly_series(spark, data_dir))


def forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crime type's series fitted and forecast twelve month ends ahead."""
    series = _series(spark, data_dir, ("crimetype",))
    return FC.forecast_predict(FC.forecast_fit(series), FC.forecast_horizon(series, 12, "month"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the forecast for every crime type and past year, beside those of repeating the year before."""
    return FC.forecast_backtest(_series(spark, data_dir, ("crimetype",)))


# Update feed ----------------------------------------------------------------


def upsert_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master after merging the update feed, latest version per id."""
    store = _store(spark, "incidents_merged", data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    return PM.merge_updates(store, incident_updates(spark, data_dir))


def restated_arrest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose arrest outcome the update feed changed."""
    store = _store(spark, "incidents_restated", data_dir)
    before = PM.build_master(store, incident_reports(spark, data_dir))
    add_feed(store, incident_updates(spark, data_dir))
    return MG.restated_arrest_changes(before, current_incidents(store))


def link_incident_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that the export or the update feed ties together through shared case numbers."""
    keys = ["id", "casenumber"]
    return ID.link_incident_identities(
        incident_reports(spark, data_dir).select(keys).unionByName(incident_updates(spark, data_dir).select(keys)))


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each incident with the span in which it was valid, and read it back."""
    store = _store(spark, "incidents_dated", data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    add_feed(store, incident_updates(spark, data_dir))
    return store_version_history(store)


def refresh_summaries_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, merge the feed, refresh only the touched years; row counts."""
    store = _built(spark, data_dir, "incidents_refreshed")
    PM.merge_updates(store, incident_updates(spark, data_dir), refresh=True)
    return store.row_counts(list(PS.SUMMARIES))


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count that merging the feed moves, from the changed incidents alone; the count tables are updated."""
    store = _store(spark, "incidents_counted", data_dir)
    PM.build_master(store, incident_reports(spark, data_dir))
    PC.update_counts(store)
    add_feed(store, incident_updates(spark, data_dir))
    return PC.update_counts(store)


# Reports --------------------------------------------------------------------


def _saved_report(spark: SparkSession, data_dir: str, prefix: str, report) -> DataFrame:
    """Store all tables of a report and return the stored main table."""
    store = _store(spark, "incidents_reports", data_dir)
    RP.save_report(store, prefix, report)
    return store.read(f"{prefix}_table")


def severity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity counts side by side; breakdown and counts stored beside it."""
    return _saved_report(spark, data_dir, "severity", RP.severity_report(base(spark, data_dir)))


def arrest_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest shares per year; overall share and yearly rate stored beside it."""
    return _saved_report(spark, data_dir, "arrest_history", RP.arrest_history_report(master(spark, data_dir)))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year forecast with band, trend, season and actuals; top lists stored beside it."""
    return _saved_report(spark, data_dir, "forecast", RP.forecast_report(master(spark, data_dir)))


# Models ---------------------------------------------------------------------


def arrest_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest probability of each 2017-2018 incident from a model trained on earlier years."""
    return ML.arrest_likelihood_model(master(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means hotspots of each map year's major incidents."""
    return G.hotspot_clusters(B.geo_points(base(spark, data_dir)))


def hotspot_clusters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight hotspots of each map year's major incidents from stated seeds, reproducible."""
    return G.seeded_hotspots(B.geo_points(base(spark, data_dir)))


# Patterns for patrol planning -------------------------------------------------


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that follow an earlier one of the same type nearby within two weeks."""
    return P.near_repeat_incidents(deduplicate(spark, data_dir))


def crime_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a crime type rose far above its usual level in a district."""
    return P.crime_spike_alerts(master(spark, data_dir))


def fill_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely wards and community areas of incidents without one; how often known ones are found again is stored beside them."""
    reports = store_rows(deduplicate(spark, data_dir).select("id", "x_coordinate", "y_coordinate", "latitude", "longitude", *AR.AREA_COLUMNS))
    store = _store(spark, "incidents_areas", data_dir)
    store.write("area_recovery", AR.area_recovery(reports))
    return AR.fill_missing_areas(reports)


def same_incident_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online reports and police incidents that likely describe the same event."""
    return MT.same_incident_candidates(deduplicate(spark, data_dir), read_input(spark, data_dir, "online_reports"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a crime type's level in a district changed for good."""
    return LV.level_shifts(monthly_series_by_type_district(spark, data_dir))


def unusual_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas and spans of weeks with far more incidents of a type than expected."""
    return SC.unusual_clusters(P.placed_incidents(deduplicate(spark, data_dir)))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's hotspots of major incidents, in whatever shape and number they have."""
    return DN.density_clusters(P.placed_incidents(deduplicate(spark, data_dir), also=["year"]))
