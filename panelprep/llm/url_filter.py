"""Allow and block rules for URLs, applied by a sort-merge range join in built-in functions only.

With its labels reversed, a host's key is a prefix of its subdomains' keys, and the keys with one prefix form an
interval of the sort order. Two such intervals are nested or apart. So rules and URLs are sorted together, and a sweep
keeps the rules that are open on a stack. One sweep finds the listed hosts above each URL, and a second one the
longest listed path under each of those. Neither side is broadcast whole, so a block list may have any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    least,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from panelprep.llm.folds import scan_left
from panelprep.operators.joins import lookup_join
from panelprep.operators.ordering import POSITION_COLUMN, sort_into_blocks
from panelprep.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# The sorted rules and URLs are swept in runs of this many, however many share a host. A power of two.
RUN_LENGTH = 256

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STACK = "array<struct<key: string, host: string, path: string, verdict: string>>"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for each row's ``url``, under ``rules`` of ``(host, path, verdict)``.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path follows
    up to ``?``, ``#`` or the end. Both are empty for null and without ``://``. A rule fits its host and all
    subdomains if the path starts with its own. The longest rule wins, and among equally long ones that with the
    longer host. Without a rule, ``rule`` is null and the verdict is ``default``.

    A rule that is listed with both verdicts blocks. One with a null path fits all paths, and one with a null host or
    verdict is ignored. Null and repeated ids are judged row by row, other columns are ignored, and no pages give no
    rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    places = pages.select(
        pages[id_column].alias("id"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    )

    listed = rules.where(col("host").isNotNull() & col("verdict").isNotNull())
    listed = listed.groupBy(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    )
    listed = materialize(listed.agg(F.max("verdict").alias("verdict")), "rules")
    listed_hosts = listed.select(
        "host", lit("").alias("path"), lit("").alias("verdict")
    ).distinct()

    under_hosts = _match_prefix_rules(
        places.select("host", "path").distinct(), listed_hosts, _host_key(col("host"))
    )
    per_host = under_hosts.select("host", "path", explode("stack.host").alias("above"))
    under_paths = _match_prefix_rules(
        per_host, listed, _path_key(col("host")), _path_key(col("above"))
    )

    innermost = try_element_at("stack", lit(-1))
    name = concat(innermost.host, innermost.path)
    verdict = innermost.verdict
    precedence = struct(
        F.length(name),
        F.length(innermost.host),
        name.alias("rule"),
        verdict.alias("verdict"),
    )
    winners = (
        under_paths.where(size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    winners = materialize(
        winners.select("host", "path", "winner.rule", "winner.verdict"), "winners"
    )
    return lookup_join(places, winners, ["host", "path"], "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())


def _host_key(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host: Column) -> Column:
    """The path under exactly this host; no host holds the ``#`` between them."""
    return concat(_host_key(host), lit("#"), col("path"))


def _match_prefix_rules(
    probes: DataFrame,
    rules: DataFrame,
    rule_key: Column,
    probe_key: Column | None = None,
) -> DataFrame:
    """Each probe's ``host`` and ``path``, and the ``stack`` of rules whose keys begin its own, outermost first."""
    openings = rules.select(rule_key.alias("key"), "host", "path", "verdict")
    visits = probes.select(
        (rule_key if probe_key is None else probe_key).alias("key"), "host", "path"
    )
    events = openings.unionByName(visits, allowMissingColumns=True).withColumn(
        "is_probe", isnull("verdict")
    )
    events = sort_into_blocks(events, ["key", "is_probe", "host", "path"])
    events = events.withColumn(
        "run", col(POSITION_COLUMN) - col(POSITION_COLUMN) % RUN_LENGTH
    )
    fields = struct(*openings.columns)

    # What is open when a run begins follows from its first key alone, so the runs are swept independently.
    longest = openings.agg(F.max(F.length("key"))).first()[0] or 1
    lengths = sequence(lit(1), least(F.length("key"), lit(longest)))
    prefixes = transform(lengths, lambda length: substring("key", 1, length))
    beginnings = events.where(col("run") == col(POSITION_COLUMN)).select(
        "run", explode(prefixes).alias("key")
    )
    open_rules = lookup_join(beginnings, openings, ["key"]).groupBy("run")
    open_rules = open_rules.agg(sort_array(collect_list(fields)).alias("open"))

    def step(stack: Column, event: Column) -> Column:
        enclosing = F.filter(stack, lambda rule: event.key.startswith(rule.key))
        return when(event.verdict.isNull(), enclosing).otherwise(
            array_union(enclosing, array(event))
        )

    in_order = sort_array(collect_list(struct(POSITION_COLUMN, fields.alias("event"))))[
        "event"
    ]
    runs = (
        events.groupBy("run")
        .agg(in_order.alias("event"))
        .join(open_rules.hint("merge"), "run", "left")
    )
    stacks = scan_left(col("event"), coalesce("open", array().cast(_STACK)), step)
    swept = runs.withColumn("stack", stacks).select(
        inline(arrays_zip("event", "stack"))
    )
    return swept.where(isnull("event.verdict")).select(
        "event.host", "event.path", "stack"
    )
