"""Entity resolution for adverts. Filenames are unreliable keys because copies are renamed and IDs are reused."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from vacancylens.distributed.components import connected_components
from vacancylens.distributed.joins import join_sized_lookup, join_group_aggregate
from vacancylens.distributed.ordering import with_range_slices, with_running_total
from vacancylens.functions.columns import any_of, let
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.text import trim_whitespace, trim_to_null
from vacancylens.operators.selection import drop_incomplete
from vacancylens.sources.scratch import staged

RECORD_COLUMNS = ["source_table", "filename", "job_title", "date_text", "organisation"]

# An ID with more rows than this is a hot key: its rows are neither collected in one task nor compared pairwise.
MAX_GATHERED_ROWS = 256

_MATCH_FIELDS = ("title", "day", "employer")
_RESOLVED_COLUMNS = [
    *RECORD_COLUMNS,
    "base_id",
    "advert_no",
    "row_count",
    "advert_rows",
]


def base_id(filename: Column) -> Column:
    """Strip one trailing copy suffix such as " (1)" from the filename, then one trailing ".html"."""
    return regexp_replace(
        regexp_replace(filename, r" \([0-9]+\)\z", ""), r"\.html\z", ""
    )


def resolve_identities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assign each distinct record (``RECORD_COLUMNS``) in the named jobs tables to an advert, one row per record.

    Rows missing a filename, title or year are excluded. Two records with the same ``base_id`` match if at least one of
    title, day and employer is equal and at most one differs. Comparisons ignore case and surrounding whitespace, and a
    null day or employer counts as neither equal nor different. Each connected component of matches is one advert,
    numbered from 1 within its ``base_id`` by ``advert_no``. ``row_count`` and ``advert_rows`` are the input row counts
    of the record and of its advert.

    Most IDs are shuffled once and resolved within a partition. Hot IDs use a distributed graph algorithm that gives
    the same result. The input tables are scanned several times, so they should be cheap to read.
    """
    tagged_dfs = (
        drop_incomplete(jobs).withColumn("source_table", lit(name))
        for name, jobs in tables.items()
    )
    records = reduce(DataFrame.union, (df.select(*RECORD_COLUMNS) for df in tagged_dfs))
    records = records.withColumn("base_id", base_id(col("filename")))
    flagged = join_group_aggregate(
        records,
        ["base_id"],
        "is_crowded",
        when(count("*") > MAX_GATHERED_ROWS, True),
        "left",
    )
    is_hot_key = col("is_crowded").isNotNull()
    resolved = _resolve_in_arrays(flagged.filter(~is_hot_key))
    hot_records = flagged.filter(is_hot_key)
    return (
        resolved
        if hot_records.isEmpty()
        else resolved.union(_resolve_as_graph(hot_records))
    )


def summarize_identities(resolved: DataFrame) -> DataFrame:
    """Return one row counting distinct adverts, IDs shared by several adverts, and adverts with several filenames."""
    # Single-record adverts need no grouping, so they skip the shuffle.
    is_single_record = col("row_count") == col("advert_rows")
    single_record_adverts = resolved.filter(is_single_record).select(
        "base_id", "advert_no", lit(False).alias("renamed")
    )
    multi_record_groups = resolved.filter(~is_single_record).groupBy(
        "base_id", "advert_no"
    )
    adverts = single_record_adverts.union(
        multi_record_groups.agg(F.min("filename") != F.max("filename"))
    )
    return adverts.agg(
        count("*").alias("distinct_adverts"),
        count_if(col("advert_no") == 2).alias("shared_ids"),
        count_if("renamed").alias("adverts_with_several_names"),
    )


def _extract_match_fields(record: Column) -> list[Column]:
    """Return the normalised ``_MATCH_FIELDS`` of a ``RECORD_COLUMNS`` struct."""
    return [
        trim_whitespace(lower(record["job_title"])).alias("title"),
        parse_mixed_date(record["date_text"]).alias("day"),
        trim_to_null(lower(record["organisation"])).alias("employer"),
    ]


def _resolve_in_arrays(df: DataFrame) -> DataFrame:
    """Resolve each ID by collecting its rows into an array and clustering them."""
    # A window sorts the rows once, whereas groupBy with collect_list would sort on both sides of the shuffle.
    id_window = Window.partitionBy("base_id").orderBy("base_id")
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = df.select(
        "base_id",
        collect_list(struct(*RECORD_COLUMNS)).over(unbounded_window).alias("rows"),
        row_number().over(id_window).alias("row_no"),
    ).filter(col("row_no") == 1)
    records, advert = col("rows"), col("advert")
    adverts = when(F.size(records) == 1, array(records)).otherwise(
        _cluster_records(records)
    )
    counts = {
        "advert_no": col("place") + 1,
        "row_count": F.size(F.filter(advert, lambda row: row == col("record"))).cast(
            "long"
        ),
        "advert_rows": F.size(advert).cast("long"),
    }
    return (
        collected.select("base_id", posexplode(adverts).alias("place", "advert"))
        .withColumn("record", explode(array_distinct(advert)))
        .withColumns(counts | {name: col("record")[name] for name in RECORD_COLUMNS})
        .select(*_RESOLVED_COLUMNS)
    )


def _cluster_records(records: Column) -> Column:
    """Cluster an array of ``RECORD_COLUMNS`` structs into one array per advert, sorted by first record."""

    def add_to_clusters(clusters: Column, candidate: Column) -> Column:
        def has_match(cluster: Column) -> Column:
            return exists(cluster, lambda member: _records_match(member, candidate))

        merged = concat(flatten(F.filter(clusters, has_match)), array(candidate))
        return concat(
            F.filter(clusters, lambda cluster: ~has_match(cluster)), array(merged)
        )

    def build_clusters(members: Column) -> Column:
        return aggregate(
            F.slice(members, 2, F.size(members)),
            array(F.slice(members, 1, 1)),
            add_to_clusters,
        )

    members = transform(
        records,
        lambda record: struct(record.alias("record"), *_extract_match_fields(record)),
    )
    return sort_array(
        transform(
            let(members, build_clusters), lambda cluster: sort_array(cluster["record"])
        )
    )


def _records_match(left: Column, right: Column) -> Column:
    field_matches = [left[name] == right[name] for name in _MATCH_FIELDS]
    mismatch_count = sum(
        is_equal.eqNullSafe(False).cast("int") for is_equal in field_matches
    )
    return any_of(is_equal.eqNullSafe(True) for is_equal in field_matches) & (
        mismatch_count <= 1
    )


def _resolve_as_graph(df: DataFrame) -> DataFrame:
    """Resolve IDs with connected components. Handles any number of rows per ID but needs many shuffles."""
    distinct_records = df.groupBy(*RECORD_COLUMNS, "base_id").agg(
        count("*").alias("row_count")
    )
    records = staged(
        distinct_records.select(
            "*",
            *_extract_match_fields(struct(*RECORD_COLUMNS)),
            monotonically_increasing_id().alias("node")
        )
    )
    components = connected_components(_build_match_edges(records))
    clustered = staged(
        records.join(components, "node", "left").withColumn(
            "advert", coalesce("component", "node")
        )
    )

    adverts = clustered.groupBy("base_id", "advert").agg(
        F.min(struct(*RECORD_COLUMNS)).alias("first_record"),
        F.sum("row_count").alias("advert_rows"),
    )
    partition_and_order = ["base_id"], ["first_record"]
    ranked = with_running_total(
        with_range_slices(adverts, *partition_and_order), *partition_and_order, lit(1)
    )
    advert_numbers = staged(
        ranked.select(
            "advert", col("running_total").cast("int").alias("advert_no"), "advert_rows"
        )
    )
    return join_sized_lookup(
        clustered, advert_numbers, ["advert"], advert_numbers.count()
    ).select(*_RESOLVED_COLUMNS)


def _build_match_edges(records: DataFrame) -> DataFrame:
    """Build at most six edges per record, giving the same connected components as pairwise matching.

    Records are blocked on each match field and each pair of fields. In a two-field block, all records match. In a
    one-field block, a record with a null in another field matches all the others. In both cases it is enough to
    connect the block's records to a single hub node.
    """
    blocking_keys = [
        _blocking_key(fields)
        for size in (1, 2)
        for fields in combinations(_MATCH_FIELDS, size)
    ]
    blocks = (
        records.select("node", inline(array(*blocking_keys)))
        .filter("is_known")
        .drop("is_known")
    )
    hub = when(count("*") > 1, F.min(when(col("links_all"), col("node"))))
    return (
        join_group_aggregate(blocks, ["values"], "hub", hub)
        .select("node", "hub")
        .toDF("source", "target")
    )


def _blocking_key(fields: Sequence[str]) -> Column:
    key_values = struct(
        "base_id",
        *(when(lit(name in fields), col(name)).alias(name) for name in _MATCH_FIELDS)
    )
    matches_all = lit(len(fields) > 1) | any_of(
        col(name).isNull() for name in _MATCH_FIELDS
    )
    is_key_complete = ~any_of(col(name).isNull() for name in fields)
    return struct(
        key_values.alias("values"),
        matches_all.alias("links_all"),
        is_key_complete.alias("is_known"),
    )
