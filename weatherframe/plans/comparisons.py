"""Readings compared across stations, years and seasons, and gaps between them filled.

Each public function taking ``(spark, tables_dir)`` works on the landed lines of the
archive. The ``*_SQL`` constants state the same results in SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe import session
from weatherframe.operators import adjustment, aggregates, gaps, histograms, histories, ingest, neighbours, seasons
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.plans.statistics import valid_observations
from weatherframe.sources import tables


def adjusted_yearly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperatures that stay comparable when the reporting stations change."""
    return adjustment.adjusted_yearly_temperature(valid_observations(spark, tables_dir))


STATION_TURNOVER_SQL = f"""WITH {PARSED_LINES_SQL},
reports AS (SELECT DISTINCT station_id, year FROM parsed WHERE status = 'valid'),
stations AS (SELECT year, count(*) AS n FROM reports GROUP BY year)
SELECT a.year AS first_year, b.year AS second_year, a.n AS first_stations, b.n AS second_stations,
       (SELECT count(*) FROM reports p JOIN reports q USING (station_id)
        WHERE p.year = a.year AND q.year = b.year) AS shared
FROM stations a JOIN stations b ON a.year < b.year"""


def station_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stations any two years share."""
    return adjustment.station_turnover(valid_observations(spark, tables_dir))


COMPARE_WITH_NEIGHBOURS_SQL = f"""WITH {PARSED_LINES_SQL},
placed AS (
  SELECT station_id, observed_at::DATE AS day, temp_tenths / 10.0::DOUBLE AS t,
         substring(value, 29, 6) AS a, substring(value, 35, 7) AS b
  FROM parsed WHERE status = 'valid' AND observed_at IS NOT NULL),
readings AS (
  SELECT station_id, a::INTEGER AS latitude, b::INTEGER AS longitude, day,
         t - avg(t) OVER (PARTITION BY station_id, month(day)) AS departure
  FROM (SELECT * FROM placed
        WHERE regexp_full_match(a, '[+-][0-9]{{5}}') AND regexp_full_match(b, '[+-][0-9]{{6}}'))
  WHERE abs(a::INTEGER) <= 90000 AND abs(b::INTEGER) <= 180000),
days AS (
  SELECT station_id, latitude, longitude, day, sum(departure) AS departed, count(*) AS n
  FROM readings GROUP BY ALL),
sites AS (
  SELECT DISTINCT station_id, latitude, longitude, radians(latitude / 1000.0) AS lat, radians(longitude / 1000.0) AS lon
  FROM days),
pairs AS (
  SELECT s.station_id, s.latitude, s.longitude, o.station_id AS os, o.latitude AS ola, o.longitude AS olo
  FROM sites s JOIN sites o ON s.station_id <> o.station_id
  WHERE 12742 * asin(sqrt(least(1, sin((o.lat - s.lat) / 2) ** 2
        + cos(s.lat) * cos(o.lat) * sin((o.lon - s.lon) / 2) ** 2))) <= 500),
around AS (
  SELECT p.station_id, p.latitude, p.longitude, d.day, count(*) AS neighbours, sum(departed) / sum(n) AS departure
  FROM pairs p JOIN days d ON d.station_id = os AND d.latitude = ola AND d.longitude = olo GROUP BY ALL)
SELECT station_id, latitude, longitude, day, departed / n, coalesce(neighbours, 0), around.departure
FROM days LEFT JOIN around USING (station_id, latitude, longitude, day)"""


def compare_with_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a station's days were also unusual at the stations within 500 km."""
    return neighbours.compare_with_neighbours(tables.observation_lines(spark, tables_dir))


def station_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's series in parts between the months at which its level shifts."""
    return seasons.station_level_shifts(aggregates.mean_by_station_month(valid_observations(spark, tables_dir)))


FILL_MISSING_READINGS_SQL = f"""WITH {PARSED_LINES_SQL},
known AS (
  SELECT station_id, observed_at AS at, avg(DISTINCT temp_tenths) / 10 AS t FROM parsed
  WHERE status = 'valid' AND observed_at IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT DISTINCT source, byte_offset, file_modified, station_id, observed_at FROM parsed
  WHERE status = 'missing' AND observed_at IS NOT NULL)
SELECT source, byte_offset, file_modified, gaps.station_id, observed_at, b.at AS before_at, a.at AS after_at,
       CASE WHEN a.at = b.at THEN b.t
            ELSE b.t + (a.t - b.t) * (epoch(observed_at) - epoch(b.at)) / (epoch(a.at) - epoch(b.at)) END AS temperature
FROM gaps ASOF LEFT JOIN known b ON gaps.station_id = b.station_id AND observed_at >= b.at
          ASOF LEFT JOIN known a ON gaps.station_id = a.station_id AND observed_at <= a.at"""


def fill_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate for every missing reading from the station's readings around it."""
    return gaps.fill_missing(ingest.ingest_observations(tables.observation_lines(spark, tables_dir)))


UNUSUAL_DAYS_SQL = f"""WITH {PARSED_LINES_SQL},
days AS (
  SELECT station_id, observed_at::DATE AS day, max(temp_tenths) AS high, min(temp_tenths) AS low,
         dayofyear(make_date(2000, month(day), day(day))) - 1 AS number
  FROM parsed WHERE status = 'valid' AND observed_at IS NOT NULL GROUP BY ALL),
seasons AS (
  SELECT d.station_id, d.day, d.high, d.low, count(*) AS m,
         list_sort(list(o.high)) AS highs, list_sort(list(o.low)) AS lows
  FROM days d JOIN days o ON d.station_id = o.station_id AND (o.number - d.number + 368) % 366 <= 4
  GROUP BY ALL),
judged AS (SELECT *, highs[(9 * m + 9) // 10] AS warm, lows[(m + 9) // 10] AS cold FROM seasons)
SELECT station_id, day, 'warm' AS kind, high / 10.0::DOUBLE, warm / 10.0::DOUBLE, m FROM judged WHERE high > warm
UNION ALL
SELECT station_id, day, 'cold', low / 10.0::DOUBLE, cold / 10.0::DOUBLE, m FROM judged WHERE low < cold"""


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that were unusually warm or cold for their station and time of year."""
    return seasons.unusual_days(valid_observations(spark, tables_dir))


QUARTILES_FROM_SUMMARIES_SQL = f"""WITH {PARSED_LINES_SQL},
spans AS (
  SELECT year // 10 * 10 AS decade, temp_tenths AS t FROM parsed WHERE status = 'valid'
  UNION ALL SELECT NULL, temp_tenths FROM parsed WHERE status = 'valid'),
sorted AS (SELECT decade, count(*) AS n, list_sort(list(t)) AS t FROM spans GROUP BY decade)
SELECT decade, n, t[(n + 3) // 4] / 10.0::DOUBLE, t[(n + 1) // 2] / 10.0::DOUBLE, t[(3 * n + 3) // 4] / 10.0::DOUBLE
FROM sorted"""


def quartiles_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles per decade from stored histograms of every batch.

    The later half of the batches is added to the summaries of the first, whose lines are not read again.
    """
    valid = valid_observations(spark, tables_dir)
    path = session.fresh_path(spark, "temperature-histograms")
    batch = F.regexp_replace("source", r"/[^/]*\z", "")
    batches = tables.observation_lines(spark, tables_dir).select(batch.alias("batch")).distinct()
    middle = batches.orderBy("batch").offset(batches.count() // 2).first()
    waves = [batch < middle.batch, batch >= middle.batch] if middle else [F.lit(True)]
    for wave in waves:
        summaries = histograms.add_summaries(valid.where(wave), path)
    return histograms.quartiles_by_decade(summaries)


STATION_TEMPERATURE_TREND_SQL = f"""WITH {PARSED_LINES_SQL},
months AS (
  SELECT station_id, year(observed_at) AS year, month(observed_at) AS month, sum(temp_tenths) / (10.0::DOUBLE * count(*)) AS t
  FROM parsed WHERE status = 'valid' AND observed_at IS NOT NULL GROUP BY ALL),
trends AS (
  SELECT a.station_id, count(*) AS pairs, list_sort(list((b.t - a.t) / (b.year - a.year))) AS slopes,
         min(a.year)::INTEGER AS first_year, max(b.year)::INTEGER AS last_year
  FROM months a JOIN months b ON a.station_id = b.station_id AND a.month = b.month AND a.year < b.year GROUP BY ALL)
SELECT station_id, pairs, slopes[(pairs + 1) // 2] * 10, first_year, last_year FROM trends"""


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each station warms or cools, in degrees per decade."""
    return seasons.station_temperature_trend(aggregates.mean_by_station_month(valid_observations(spark, tables_dir)))


STATION_HISTORY_SQL = f"""WITH {PARSED_LINES_SQL},
placed AS (
  SELECT DISTINCT station_id, observed_at AS seen, try_cast(substring(value, 29, 6) AS INTEGER) AS latitude,
         try_cast(substring(value, 35, 7) AS INTEGER) AS longitude
  FROM parsed WHERE observed_at IS NOT NULL AND regexp_full_match(substring(value, 29, 6), '[+-][0-9]{{5}}')
    AND regexp_full_match(substring(value, 35, 7), '[+-][0-9]{{6}}')),
steps AS (
  SELECT *, (latitude, longitude) IS DISTINCT FROM lag((latitude, longitude)) OVER lines AS moved
  FROM placed WHERE abs(latitude) <= 90000 AND abs(longitude) <= 180000
  WINDOW lines AS (PARTITION BY station_id ORDER BY seen, latitude, longitude)),
stays AS (
  SELECT *, sum(moved::INTEGER) OVER (PARTITION BY station_id ORDER BY seen, latitude, longitude) AS stay FROM steps)
SELECT station_id, any_value(latitude), any_value(longitude), min(seen), max(seen) FROM stays GROUP BY station_id, stay"""


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station catalogue: where each station stood, and from when to when."""
    return histories.station_history(tables.observation_lines(spark, tables_dir))


YEARLY_MEAN_REVISIONS_SQL = f"""WITH {PARSED_LINES_SQL},
releases AS (SELECT DISTINCT date_trunc('month', file_modified)::DATE AS release_month FROM parsed),
newest AS (
  SELECT release_month, year, temp_tenths, status FROM releases
  JOIN parsed ON date_trunc('month', file_modified)::DATE <= release_month
  QUALIFY row_number() OVER (PARTITION BY release_month, source, byte_offset ORDER BY file_modified DESC) = 1),
states AS (
  SELECT release_month, year, count(n.year) AS n, coalesce(sum(temp_tenths), 0) AS s
  FROM (SELECT release_month, year FROM releases, (SELECT DISTINCT year FROM newest WHERE status = 'valid'))
  LEFT JOIN (SELECT * FROM newest WHERE status = 'valid') n USING (release_month, year) GROUP BY ALL),
steps AS (
  SELECT *, lag(n, 1, 0) OVER months AS old_n, lag(s, 1, 0) OVER months AS old_s FROM states
  WINDOW months AS (PARTITION BY year ORDER BY release_month))
SELECT release_month, year, n, CASE WHEN n > 0 THEN s::DOUBLE / (10 * n) END, CASE WHEN old_n > 0 THEN old_s::DOUBLE / (10 * old_n) END
FROM steps WHERE n <> old_n OR s <> old_s"""


def yearly_mean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and how each yearly mean changed as files landed late or were corrected."""
    return histories.yearly_mean_revisions(ingest.ingest_observations(tables.observation_lines(spark, tables_dir)))
