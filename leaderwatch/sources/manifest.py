"""The export manifest: which pull is current, which envelopes are usable.

``export_pulls`` has one row per requested export. Its ``envelope`` is the
export service's JSON reply; a usable one names the landed file in ``url``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import text_after
from ..operators.joins import first_by_order

FEEDS = ["compliance", "paired", "pandemic"]
OBSERVATION_FEEDS = ["paired", "pandemic"]
# Questionnaire each observation feed exports.
FEED_QUESTIONNAIRE = {"paired": 5, "pandemic": 11}


def envelope_columns(envelope: Column) -> list[Column]:
    """url, landed_path and status of an envelope's JSON text.

    url is the top-level text field of that name. status is 'ok' (url present),
    'no_url' (valid JSON without it), 'malformed' (not valid JSON) or 'missing'
    (no envelope). landed_path is the url after the first '/files/'.
    """
    # As the only element of a list, so that text after the JSON isn't ignored.
    listed = F.try_parse_json(F.concat(F.lit("["), envelope, F.lit("]")))
    value = F.try_variant_get(listed, "$[0]", "variant")
    valid = value.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    field = F.try_variant_get(listed, "$[0].url", "variant")
    url = F.when(valid & (F.schema_of_variant(field) == "STRING"), F.try_variant_get(listed, "$[0].url", "string"))
    status = (F.when(envelope.isNull(), "missing").when(~valid, "malformed")
              .when(url.isNull(), "no_url").otherwise("ok"))
    return [url.alias("url"), text_after(url, "/files/").alias("landed_path"), status.alias("status")]


def export_manifest_scan(pulls: DataFrame) -> DataFrame:
    """Resolve each pull's envelope to the landed file path and classify it."""
    return pulls.select("pull_id", "run_id", "scope", "feed", "week_start",
                        *envelope_columns(F.col("envelope")))


def latest_run_id(pulls: DataFrame) -> int:
    """The newest run in the manifest (a single value brought to the driver)."""
    value = pulls.agg(F.max("run_id")).first()[0]
    if value is None:
        raise ValueError("the export manifest holds no runs")
    return int(value)


def run_pulls(pulls: DataFrame, run_id: int) -> DataFrame:
    """The pulls of one run: pull_id, scope, feed, week_start, week_end."""
    return (pulls.filter(F.col("run_id") == F.lit(run_id))
            .select("pull_id", "run_id", "scope", "feed", "week_start", "week_end", "requested_at"))


def latest_pulls(pulls: DataFrame, with_count: bool = True) -> DataFrame:
    """The current pull per (scope, feed, week_start): largest run_id, then pull_id.

    pull_count is how many pulls the triple has. Null scope, feed or week
    form their own groups.
    """
    order = [F.col("run_id").isNull(), -F.col("run_id"), F.col("pull_id").isNull(),
             -F.col("pull_id")]
    out = first_by_order(pulls, ["scope", "feed", "week_start"], order,
                         ["pull_id", "run_id", "week_end"],
                         count_alias="pull_count" if with_count else None)
    cols = ["scope", "feed", "week_start", "pull_id", "run_id"]
    return out.select(*cols, "pull_count") if with_count else out.select(*cols, "week_end")


def run_periods(pulls: DataFrame) -> DataFrame:
    """Weeks each run covers: label, offset from the run's newest week, pulls, feeds."""
    from ..functions.dates import period_label, weeks_between
    per_week = (pulls.groupBy("run_id", "week_start")
                .agg(F.count(F.lit(1)).alias("pulls"), F.countDistinct("feed").alias("feeds")))
    newest = pulls.groupBy("run_id").agg(F.max("week_start").alias("_newest"))
    return (per_week.join(newest, "run_id", "left")
            .select("run_id", "week_start", period_label("week_start").alias("period"),
                    weeks_between("_newest", "week_start").alias("week_offset"),
                    "pulls", "feeds"))
