"""Incremental table loads. Each load modifies its table in a single write, so it is always safe to rerun."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from terraloom.functions import ColumnOrName
from terraloom.functions.dates import timestamp_to_date
from terraloom.operators.bloom import KEYS_PER_WORD, BloomFilters
from terraloom.operators.dedupe import first_per_key, repartition_by_key, size_and_skew
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import top_rows
from terraloom.scratch import stage
from terraloom.sources.indexed_tables import IndexedTable
from terraloom.sources.tables import FILE_COLUMN, Table, filter_by_files

# Maximum Bloom filter size to broadcast, enough for 32 million keys. Only affects performance.
MAX_FILTER_BYTES = 1 << 26
# Maximum stored keys per bucket for a hash join. Larger buckets use a sort-merge join, which can spill.
MAX_HASHED_KEYS = 1 << 19
_KEYS_PER_SHARD = 1 << 14


def _in_date_ranges(ranges: Sequence[Sequence[int]], day: str) -> Column:
    if len(ranges) > 1:
        return _in_date_ranges(ranges[: len(ranges) // 2], day) | _in_date_ranges(
            ranges[len(ranges) // 2 :], day
        )
    if not ranges:
        return lit(False)
    start, end = (date_from_unix_date(lit(bound)) for bound in ranges[0])
    # An equality predicate also enables Parquet dictionary filtering.
    return (
        col(day) == start
        if ranges[0][0] == ranges[0][1]
        else col(day).between(start, end)
    )


def build_date_filter(epoch_days: Iterable[int], day: str, margin: int = 0) -> Column:
    """Build a predicate on the date column `day` that matches dates within `margin` days of any of `epoch_days`.

    The predicate uses literal date ranges so that Parquet can skip the files and pages of all other dates.
    Filters on timestamps without a time zone don't get this pushdown.
    """
    ranges: list[list[int]] = []
    for epoch_day in sorted(epoch_days):
        if ranges and epoch_day - margin <= ranges[-1][1] + 1:
            ranges[-1][1] = epoch_day + margin
        else:
            ranges.append([epoch_day - margin, epoch_day + margin])
    return _in_date_ranges(ranges, day)


def build_date_filter_from(df: DataFrame, day: str, margin: int = 0) -> Column:
    """Call `build_date_filter` with the distinct dates in the `day` column of `df`."""
    return build_date_filter(
        (
            epoch_day
            for (epoch_day,) in df.select(unix_date(day)).dropna().distinct().collect()
        ),
        day,
        margin,
    )


def compute_daily_digests(df: DataFrame, day: str, key_col: str) -> DataFrame:
    """Compute each day's row count and key digest for change detection."""
    return df.groupBy(day).agg(
        count("*").alias("n_rows"), bit_xor(xxhash64(key_col)).alias("digest")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, most_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Prefilter `df` with a Bloom filter on all columns of the materialized `keys_df`, without a shuffle.

    The result holds every matching row plus a few false positives, so a later join on the keys shuffles less data.
    If the filter is too large to broadcast, `df` is returned unchanged.
    """
    n_keys = keys_df.count()
    if 8 * n_keys > KEYS_PER_WORD * most_filter_bytes:
        return df
    bloom = BloomFilters(
        keys_df.columns, per=[], n_shards=n_keys // _KEYS_PER_SHARD + 1
    )
    return bloom.passing(df, bloom.build(keys_df))


def filter_new_rows(df: DataFrame, table: Table, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    return (
        df.join(table.read().select(*key_cols).distinct(), list(key_cols), "left_anti")
        if table.exists()
        else df
    )


def find_missing_keys(
    df: DataFrame, table: IndexedTable, date_filter: Column, n_stored: int | None = None
) -> DataFrame:
    """Return the distinct keys of `df` that are missing from the table rows matching `date_filter`.

    Only the incoming keys are shuffled, to match the table's bucketing. If `n_stored` gives an upper bound on the
    keys stored for those dates, and each bucket's share fits in memory, a hash join is used to avoid sorting.
    """
    fits_in_memory = (
        n_stored is not None and n_stored <= MAX_HASHED_KEYS * table.n_buckets()
    )
    incoming_keys = (
        df.select(*table.key).distinct().repartition(table.n_buckets(), *table.key)
    )
    stored_keys = (
        table.read_buckets()
        .filter(date_filter)
        .select(*table.key, lit(True).alias("_is_stored"))
    )
    # Avoid an anti join: the optimizer would push it below the repartition and then shuffle the bucketed side.
    joined = incoming_keys.join(
        stored_keys.hint("shuffle_hash" if fits_in_memory else "merge"),
        table.key,
        "left",
    )
    return joined.filter(isnull("_is_stored")).select(*table.key)


def find_overlapping_days(
    df: DataFrame, table: IndexedTable
) -> tuple[list[tuple[int, int]], int]:
    """Return the epoch-day ranges where `df` overlaps the table, and their total Bloom filter size in words.

    Ranges extend across days with no stored data, which keeps the predicate short when dates are sparse.
    """
    incoming_days = df.select(table.day, lit(True).alias("is_offered"))
    daily_stats = (
        incoming_days.unionByName(
            table.read_filters().select(table.day, "n_words"), allowMissingColumns=True
        )
        .groupBy(unix_date(table.day).alias("number"))
        .agg(
            F.sum("n_words").alias("n_words"), bool_or("is_offered").alias("is_offered")
        )
    )
    stored_days = sorted(daily_stats.filter(isnotnull("n_words")).collect())
    runs = [
        list(run)
        for overlaps, run in groupby(stored_days, lambda day: day.is_offered)
        if overlaps
    ]
    return [(run[0].number, run[-1].number) for run in runs], sum(
        day.n_words for run in runs for day in run
    )


def filter_new_rows_by_index(
    df: DataFrame, table: IndexedTable, most_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows whose key is not yet in the indexed table.

    A row rejected by its day's Bloom filter is definitely new. For the rest, only the keys get an exact lookup.
    False positives are rare regardless of the fraction of new rows, so the full rows need no shuffle.
    If the filters for the incoming dates are too large to broadcast, every key gets an exact lookup. If the table
    has none of those dates, both checks are skipped.
    """
    ranges, n_words = find_overlapping_days(df, table)
    if not ranges:
        return df
    date_filter = _in_date_ranges(ranges, table.day)
    n_stored = KEYS_PER_WORD * n_words
    if 8 * n_words > most_filter_bytes:
        new_keys = stage(find_missing_keys(df, table, date_filter, n_stored))
        return skew_safe_join(df, new_keys, table.key, "left_semi").select(*df.columns)
    bloom = table.bloom(table.n_buckets())
    filters = table.read_filters().filter(date_filter)
    false_positives = stage(
        find_missing_keys(bloom.passing(df, filters), table, date_filter, n_stored)
    )
    flagged = skew_safe_join(
        df, false_positives.withColumn("_is_new", lit(True)), table.key, "left"
    )
    return bloom.rejected(flagged, filters, also=isnotnull("_is_new")).select(
        *df.columns
    )


def deduplicate_new_rows(
    df: DataFrame,
    table: Table,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    day: str | Column | None = None,
    n_tasks: int | None = None,
    n_unskewed: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Return the first row, ordered by `order_by`, for each key that is not yet in the table.

    Uses the table's index on the key if it has one. Otherwise the stored keys are unioned with the input and ranked
    first, so one shuffle removes both existing keys and duplicates within the batch. If the key determines a date
    column, pass its name or a `build_date_filter` predicate as `day` to scan only the input's dates. `n_tasks` and
    `gathered` are forwarded to `first_per_key`. If the keys are not skewed, pass the row count as `n_unskewed` to
    repartition directly by key and sort only after the shuffle.
    """

    def deduplicate(candidates: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        if n_unskewed:
            candidates = repartition_by_key(candidates, key_cols, n_unskewed)
        return first_per_key(
            candidates,
            key_cols,
            sort_cols,
            n_tasks,
            table.sort_by,
            gathered or bool(n_unskewed),
        )

    if not table.exists():
        return deduplicate(df, order_by)
    if (
        isinstance(table, IndexedTable)
        and table.key == list(key_cols)
        and table.n_buckets()
    ):
        return deduplicate(filter_new_rows_by_index(df, table), order_by)
    stored = table.read()
    if day is not None:
        stored = stored.filter(
            build_date_filter_from(df, day) if isinstance(day, str) else day
        )
    candidates = df.withColumn("_is_new", lit(True)).unionByName(
        stored.select(*key_cols, lit(False).alias("_is_new")), allowMissingColumns=True
    )
    return (
        deduplicate(candidates, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )


def insert_new(
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    day: str | Column | None = None,
    n_unskewed: int | None = None,
    key_parts: Sequence[ColumnOrName] = (),
) -> int:
    """Append the result of `deduplicate_new_rows`, creating the table if needed, and return the inserted row count.

    Loads into an indexed table count the input themselves and don't need `n_unskewed`. If the key is expensive to
    compute, pass its source columns as `key_parts` so that the count can skip it. This only affects performance.
    """
    if not isinstance(table, IndexedTable):
        return table.append(
            deduplicate_new_rows(
                df, table, key_cols, order_by, day, n_unskewed=n_unskewed
            )
        )
    # Only the initial load is certain to shuffle every row, so only then is it worth ruling out skew.
    n_rows, may_be_skewed = (
        (df.count(), True)
        if table.exists()
        else size_and_skew(df, key_parts or key_cols)
    )
    sized_table = table.sized_for(n_rows)
    if may_be_skewed:
        return sized_table.append(
            deduplicate_new_rows(
                df, table, key_cols, order_by, day, sized_table.n_tasks
            )
        )
    return sized_table.append(
        deduplicate_new_rows(
            df.repartition(sized_table.n_writers(), *key_cols),
            table,
            key_cols,
            order_by,
            day,
            gathered=True,
        )
    )


def _plan_delete(table: Table, keys_df: DataFrame) -> tuple[int, DataFrame, DataFrame]:
    """Return the number of rows matching `keys_df`, the files containing them, and those files' unmatched rows."""
    stored = table.read_with_files()
    files = stage(
        stored.join(keys_df, keys_df.columns, "left_semi").groupBy(FILE_COLUMN).count()
    )
    (n_matched,) = files.agg(zeroifnull(F.sum("count"))).first()
    return (
        n_matched,
        files,
        filter_by_files(stored, files)
        .drop(FILE_COLUMN)
        .join(keys_df, keys_df.columns, "left_anti"),
    )


def upsert(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Insert `df`, replacing all existing rows with the same keys. Only files with matching rows are rewritten."""
    if table.exists():
        _, files, unmatched = _plan_delete(
            table, stage(df.select(*key_cols).distinct())
        )
        table.swap(files, unmatched.unionByName(df))
    else:
        table.append(df)


def delete_keys(table: Table, keys_df: DataFrame) -> int:
    """Delete rows matching `keys_df` on all its columns and return their count. Only affected files are rewritten."""
    n_matched, files, unmatched = _plan_delete(table, keys_df)
    if n_matched:
        table.swap(files, unmatched)
    return n_matched


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain rows dated `not_before` or later, limited to the latest `max_rows` in each `per` group.

    Ties on `time` are broken by the `ties` columns, ascending. Rows matching `preferred` rank above all others.
    """

    time: str
    max_rows: int
    not_before: date | None = None
    ties: Sequence[str] = ()
    per: Sequence[str] = ()
    preferred: Column | None = None


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load.

    Of the `previous` rows, `expired` were removed by the date cutoff and `dropped` by the row limit.
    Incoming rows are either inserted (`new`) or rejected by the retention policy (`refused`).
    """

    previous: int
    expired: int
    dropped: int
    new: int
    refused: int
    total: int


def _apply_row_limit(df: DataFrame, retention: RetentionPolicy) -> DataFrame:
    """Apply the row limit, using daily counts to prune days entirely beyond it before the shuffle."""
    priority = lit(True) if retention.preferred is None else retention.preferred
    day = struct(
        priority.alias("priority"),
        timestamp_to_date(retention.time).alias("day"),
        *retention.per,
    )
    cumulative_window = Window.partitionBy(
        *(f"_day.{name}" for name in retention.per)
    ).orderBy(desc("_day"))
    with_day = df.withColumn("_day", day)
    # Stage the days first, or the planner estimates one per input row and shuffles the whole table.
    candidate_days = stage(
        with_day.groupBy("_day")
        .count()
        .withColumn("newer", F.sum("count").over(cumulative_window) - col("count"))
        .filter(col("newer") < retention.max_rows)
        .select("_day")
    )
    order_by = [desc("_day.priority"), desc(retention.time), *retention.ties]
    candidates = skew_safe_join(with_day, candidate_days, ["_day"], "left_semi")
    return top_rows(
        candidates, order_by, retention.max_rows, "_place", retention.per
    ).drop("_day", "_place")


def load_and_prune(
    table: Table, incoming_df: DataFrame | None, retention: RetentionPolicy
) -> LoadReport:
    """Append `incoming_df`, whose rows must not already be in the table, and enforce the retention policy.

    The table is created if it doesn't exist. Only files with deleted rows are rewritten.
    """
    is_new = col(FILE_COLUMN).isNull()
    df = table.read_with_files()
    if incoming_df is not None:
        df = df.unionByName(
            stage(incoming_df.select(*table.schema.names)), allowMissingColumns=True
        )
    is_unexpired = (
        col(retention.time) >= lit(retention.not_before)
        if retention.not_before
        else lit(True)
    )
    conditions = {
        "previous": ~is_new,
        "offered": is_new,
        "young_stored": is_unexpired & ~is_new,
        "young_new": is_unexpired & is_new,
    }
    n_previous, n_incoming, n_unexpired_stored, n_unexpired_new, max_group_size = (
        df.groupBy(*retention.per)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .agg(
            *(F.sum(name) for name in conditions),
            F.max(col("young_stored") + col("young_new")),
        )
        .fillna(0)
        .first()
    )
    retained, n_retained_stored, n_retained_new = (
        df.filter(is_unexpired),
        n_unexpired_stored,
        n_unexpired_new,
    )
    if max_group_size > retention.max_rows:
        retained = stage(_apply_row_limit(retained, retention))
        n_retained_stored, n_retained_new = retained.agg(
            count_if(~is_new), count_if(is_new)
        ).first()

    if n_retained_stored < n_previous:
        counts_before, counts_after = (
            side.filter(~is_new).groupBy(FILE_COLUMN).count() for side in (df, retained)
        )
        affected_files = stage(counts_before.subtract(counts_after))
        table.swap(
            affected_files,
            filter_by_files(retained, affected_files).unionByName(
                retained.filter(is_new)
            ),
        )
    elif n_retained_new or not table.exists():
        table.append(retained.filter(is_new))
    return LoadReport(
        previous=n_previous,
        expired=n_previous - n_unexpired_stored,
        dropped=n_unexpired_stored - n_retained_stored,
        new=n_retained_new,
        refused=n_incoming - n_retained_new,
        total=n_retained_stored + n_retained_new,
    )
