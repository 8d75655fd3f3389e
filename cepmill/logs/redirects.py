"""Redirect resolution for retired codes, for which the directory returns a replacement code."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from cepmill.operators.responses import FOUND, RESPONSE_ORDER, parse_responses
from cepmill.scratch import save
from cepmill.skew.joins import LookupTable

_JUMPS_PER_PASS = 3


def extract_redirects(responses: DataFrame) -> DataFrame:
    """Return each `zipcode` whose latest hit returned a different code, given as `next_code`."""
    return (
        parse_responses(responses, fields=())
        .filter(col("status") == FOUND)
        .groupBy("zipcode")
        .agg(max_by("returned_code", struct(*RESPONSE_ORDER)).alias("next_code"))
        .filter(col("next_code") != col("zipcode"))
    )


def resolve_redirect_chains(redirects: DataFrame) -> DataFrame:
    """Add each redirect's `final_code` and number of `hops`, or mark it `circular`.

    Uses pointer jumping: each path is extended by the known path from its endpoint, so the number
    of passes is logarithmic in the longest chain. Every unresolved acyclic chain has a code close
    enough to its end to resolve in the next pass. Once a pass resolves nothing, all remaining
    paths are in a cycle or lead into one.
    """
    initial_state = {
        "reached": col("next_code"),
        "hops": lit(1).cast("long"),
        "ended": lit(False),
    }
    paths, unresolved_count = _write_and_reload_paths(
        redirects.withColumns(initial_state)
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        path_lookup = paths.select("zipcode", "reached", "hops", "ended")
        path_lookup = LookupTable(
            path_lookup.toDF("reached", "_reached", "_hops", "_ended"), "reached"
        )
        previous_count = unresolved_count
        for _ in range(_JUMPS_PER_PASS):
            paths = _extend_paths(paths, path_lookup)
        paths, unresolved_count = _write_and_reload_paths(paths)

    is_resolved = col("ended")
    return paths.select(
        "zipcode",
        "next_code",
        when(is_resolved, col("reached")).alias("final_code"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("circular"),
    )


def _extend_paths(paths: DataFrame, path_lookup: LookupTable) -> DataFrame:
    """Extend each path by the known path from its endpoint, or mark it `ended` if none exists."""
    return path_lookup.attach_to(paths).select(
        "zipcode",
        "next_code",
        coalesce("_reached", "reached").alias("reached"),
        (col("hops") + coalesce("_hops", lit(0))).alias("hops"),
        coalesce("_ended", lit(True)).alias("ended"),
    )


def _write_and_reload_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Write and reload `paths`, and return them with the number still unresolved.

    Uses a table because Spark's size estimates compound across successive checkpoints.
    """
    observation = Observation()
    observed_paths = paths.observe(observation, count_if(~col("ended")).alias("open"))
    return save(observed_paths, "redirects"), observation.get["open"]
