"""Group failures into incidents by time proximity and shared attributes."""

from pyspark.sql import DataFrame

from buildtally.functions.builds import FAILED
from buildtally.functions.clock import bucket_index
from buildtally.operators.components import connected_components, with_component
from buildtally.operators.frames import over, summarize
from buildtally.operators.intervals import assign_burst_ids
from buildtally.workspace import checkpoint


def failure_incidents(builds: DataFrame, within_sec: int = 1800) -> DataFrame:
    """Transitively group failures that start at most `within_sec` apart and share a job, agent or change.

    Failures are sessionized into bursts per job, agent and change. Linking each failure to one member of each
    of its three bursts gives the same connected components as generating all pairwise edges.
    """
    failures = checkpoint(
        builds.filter(FAILED).selectExpr(
            "line_id", "job", "agent", "change_id", "start_time", "end_time"
        )
    )
    attributes = failures.selectExpr(
        "line_id",
        "start_time",
        f"{bucket_index('start_time', within_sec)} AS slot",
        "posexplode(array(job, agent, nullif(change_id, ''))) AS (kind, trait)",
    ).filter("trait IS NOT NULL")
    keys = ["kind", "trait"]
    buckets = summarize(
        attributes,
        [*keys, "slot"],
        member="min(line_id)",
        first_start="min(start_time)",
        last_start="max(start_time)",
    )
    representatives = assign_burst_ids(buckets, keys, within_sec).selectExpr(
        *keys, "slot", f"first(member) {over([*keys, 'burst'], 'slot')} AS anchor"
    )
    edges = attributes.join(representatives, [*keys, "slot"]).selectExpr(
        "line_id AS a", "anchor AS b"
    )
    return summarize(
        with_component(failures, "line_id", connected_components(edges)),
        ["component"],
        incident_id="min(line_id)",
        failures="count(*)",
        jobs="count(DISTINCT job)",
        agents="count(DISTINCT agent)",
        started_at="min(start_time)",
        ended_at="max(end_time)",
    ).drop("component")
