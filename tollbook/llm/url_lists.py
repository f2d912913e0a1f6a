"""Point-in-time evaluation of crawled URLs against blocklists and allowlists.

A list is a timestamped changelog of entries such as ``example.com`` or ``example.com/forum``. An entry also matches its
subdomains and subpaths. The changelog is converted to validity intervals, and each capture is equi-joined on its
candidate keys to the interval containing its fetch time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    element_at,
    expr,
    lag,
    lead,
    lit,
    lower,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)

from tollbook.operators.joins import join_broadcast_or_salted, join_salted
from tollbook.session import materialize

# Valid actions in increasing precedence, which breaks ties between changes with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#]*+|(?=[?#]|\s*$))"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert rows of ``entry``, ``action`` and ``effective_at`` to ``[valid_from, valid_to)`` intervals.

    An entry is blocked or allowed until its next change; ``valid_to`` is null for open intervals. Entries are compared
    ignoring case, scheme, port and leading or trailing dots and slashes. Consecutive duplicate actions are ignored, as
    are rows with a null, an unknown action or no host.
    """
    host, path = _parse_host_and_path(col("entry"))
    precedence = array_position(lit(list(ACTIONS)), lower("action")).cast("int")
    valid_df = changes.filter(
        (host != "") & (precedence > 0) & col("effective_at").isNotNull()
    )
    grouped = valid_df.groupBy(
        concat_ws("/", host, path).alias("entry"),
        col("effective_at").alias("valid_from"),
    )
    states = grouped.agg(
        element_at(lit(list(ACTIONS)), F.max(precedence)).alias("action")
    )
    window = Window.partitionBy("entry").orderBy("valid_from")
    transitions = states.withColumn("previous", lag("action").over(window)).filter(
        "NOT action <=> previous"
    )
    intervals = transitions.select(
        "entry",
        "action",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def evaluate_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked``, the matching ``entry`` and its ``valid_from`` to rows with a ``url`` and ``fetched_at``.

    The most specific entry active at fetch time applies (longest host, then longest path), so an allow entry can
    override a broader block. Rows with no match, no parseable host or no fetch time are not blocked and get a null
    ``entry`` and ``valid_from``. Duplicate rows and other columns are preserved, but added columns overwrite any of the
    same name. Empty input gives an empty result, and an empty changelog blocks nothing.
    """
    keys = ["url", "fetched_at"]
    matches = materialize(
        _match_intervals(
            captures.select(keys).dropna(),
            materialize(build_validity_intervals(changes)),
        )
    )
    packed = captures.select(*keys, struct("*").alias("row")).withColumn(
        "draw", F.hash(to_json("row"))
    )
    row = (
        col("row")
        .withField("blocked", col("action").eqNullSafe("block"))
        .withField("entry", col("entry"))
        .withField("valid_from", col("valid_from"))
    )
    return (
        join_salted(packed, matches, keys, spread_by=["draw"], how="left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _match_intervals(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the most specific active interval for each ``url`` and ``fetched_at`` that has a match."""
    n_labels = size(split(substring_index("entry", "/", 1), r"\."))
    n_segments = size(split("entry", "/")) - 1
    # Cap the candidate keys for long URLs: a key with more labels or segments than any entry cannot match.
    max_labels, max_segments = (
        intervals.select(F.max(n_labels), F.max(n_segments)).fillna(1).first()
    )

    host, path = _parse_host_and_path(col("url"))
    is_ip_address = host.rlike(r"^[0-9.]+$")
    labels = when(is_ip_address, array(host)).otherwise(split(host, r"\."))
    candidate_keys = (
        captures.withColumns({"labels": labels, "path": path})
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(path), {max_segments}))) AS n_segments",
        )
        .withColumn(
            "domain", expr("array_join(slice(labels, -n_labels, n_labels), '.')")
        )
        .selectExpr(
            "url",
            "fetched_at",
            "concat_ws('/', domain, slice(path, 1, n_segments)) AS entry",
        )
    )
    active = join_broadcast_or_salted(
        candidate_keys, intervals, ["entry"], spread_by=["url", "fetched_at"]
    ).filter("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    best_match = max_by(
        struct("entry", "action", "valid_from"), struct(n_labels, n_segments)
    )
    return (
        active.groupBy("url", "fetched_at")
        .agg(best_match.alias("deciding"))
        .select("url", "fetched_at", "deciding.*")
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host (an empty string if it cannot be parsed) and the path segments."""
    host, path = (regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2))
    return btrim(host, lit(".")), array_remove(split(trim(path), "/"), "")
