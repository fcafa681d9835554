"""Quality of delivered outlink files, whose lines and arrival times come in separate tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.edges import WHITESPACE_RUN_SQL
from iterlytics.operators.parse import classify_edge_lines
from iterlytics.operators.quality import classified_quality_by_file, delay_minutes, is_late
from iterlytics.operators.ranking import materialize
from iterlytics.plans.tables import job_folder, url_lines
from iterlytics.sources.lines import read_table


def url_delivery_quality_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per delivered file: lines, valid, invalid and late lines, first event and last arrival.

    Lines are matched with their arrivals by line_id. A line without an arrival counts but is not late; an
    arrival without a line is ignored. The new folder `out` gets the table `late_lines`: line_id, file,
    event_time, arrived_at and delay_minutes of each line that took more than an hour. Lines are parsed
    before the match, so their texts never move.
    """
    out = out or job_folder(spark, "url-delivery-job")
    lines = classify_edge_lines(url_lines(spark, folder), "string").select("line_id", "file", "event_time", "valid")
    arrivals = read_table(spark, folder, "url_arrivals").select("line_id", "arrived_at")
    matched = lines.join(arrivals, "line_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        late = matched.where(is_late())
        late.select("line_id", "file", "event_time", "arrived_at", delay_minutes().alias("delay_minutes")).write.parquet(f"{out}/late_lines")
        return materialize(classified_quality_by_file(matched))
    finally:
        matched.unpersist()


URL_DELIVERY_QUALITY_JOB_SQL = f"""
WITH matched AS (
  SELECT l.file, l.event_time, a.arrived_at, coalesce(regexp_split_to_array(l.value, '{WHITESPACE_RUN_SQL}')[2], '') <> '' AS valid
  FROM url_lines l LEFT JOIN url_arrivals a ON l.line_id = a.line_id)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines, count(*) FILTER (WHERE NOT valid) AS invalid_lines,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600000000) AS late_lines,
       min(event_time) AS first_event, max(arrived_at) AS last_arrival
FROM matched GROUP BY file"""
