"""Row filters and deduplication.

Missing means NULL or floating NaN throughout (see ``functions.missing``).
Spark's ``na.drop`` already treats NaN as missing in floating columns, and its
grouping treats NULL as equal to NULL and NaN as equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starlight.functions.missing import is_missing
from starlight.session import work_root


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is missing."""
    return df.na.drop(how="all")


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows missing any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows missing any column."""
    return df.na.drop(how="any")


#: A number that rows take from their values, for :func:`bring_together`.
PLACE = "_place"
TASK_ROWS = 400_000  # whole arrival records that a task looks through for repeats, in about 350 MB


def _tasks(df: DataFrame, rows: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // TASK_ROWS)


def bring_together(
    df: DataFrame, columns: Sequence[str | Column], near: Sequence[Column] = (), rows: int | None = None
) -> DataFrame:
    """Move rows that agree in ``columns`` to the same task, and add :data:`PLACE`.

    Grouping or windows by :data:`PLACE` and any further columns need no other exchange.  The tasks
    behind the exchange have a size that adaptive execution chooses, so what they hold does not grow
    with the input or with the parts it is read in.  ``near`` are whole numbers or text that follow
    from ``columns``: rows are dealt out in ranges of them, so each task has few of their values.

    The session's number of shuffle partitions limits how many tasks adaptive execution can choose.
    With ``rows``, the number of rows where it is known, there is a task for every :data:`TASK_ROWS`.
    """
    tasks = [] if rows is None else [_tasks(df, rows)]
    place = F.hash(F.lit(0), *columns)  # one place for all rows when there are no columns
    if not near:
        return df.withColumn(PLACE, place).repartition(*tasks, PLACE)
    # A range that is one value of ``near`` can still be split, into this many tasks.
    placed = df.withColumn(PLACE, F.struct(*near, F.pmod(place, F.lit(1 << 16)).alias("part")))
    return placed.repartitionByRange(*tasks, PLACE)


def dedup_rows(df: DataFrame, near: Sequence[Column] = (), rows: int | None = None) -> DataFrame:
    """Exact-duplicate removal over all columns.

    Few rows of a table repeat, so looking for repeats before the exchange would fill each reading
    task's memory with nearly all its rows.  Copies of one row meet in one task, which reads them one
    after the other and holds one.  ``near`` and ``rows`` are those of :func:`bring_together`.
    """
    return bring_together(df, df.columns, near, rows).dropDuplicates().drop(PLACE)


NUMBERS = 1 << 40  # rows get a number below this from their values; few different rows share one
WORD, BLOCK = 64, 512  # marks in a whole number, and whole numbers in a row of marks
BLOCK_BITS = (WORD * BLOCK).bit_length() - 1
MOST_MARKS = 1 << 27  # 16 MB


def _marked(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``df`` with a column ``_repeats``: false only for rows that no other row equals.

    Only the rows' numbers move between tasks.  Those found twice are marked in a table of bits
    whose size is bounded, so every task can have it.  Also returns how many rows had such a number.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints need the shared folder registered
    marks = min(MOST_MARKS, max(WORD * BLOCK, 1 << rows.bit_length()))
    number = F.xxhash64(*df.columns).bitwiseAND(NUMBERS - 1)
    mark = F.col("number") % marks
    found = Observation()
    twice = (
        df.select(number.alias("number")).repartition(_tasks(df, rows), "number")
        .groupBy("number").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .observe(found, F.sum("n").alias("rows"))
        .select(F.floor(mark / WORD).alias("word"), F.expr(f"shiftleft(1L, cast(number % {WORD} as int))").alias("bits"))
    )
    words = twice.union(spark.range(marks // WORD).select("id", F.lit(0).cast("bigint")))
    blocks = (
        words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / BLOCK).alias("_block"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words"))
        .checkpoint()
    )
    # Rows are hashed once: as neither column can be NULL, the join adds no filter that would hash them again.
    place = F.col(PLACE)
    placed = df.withColumn(PLACE, number.bitwiseAND(marks - 1)).withColumn("_block", F.shiftright(place, BLOCK_BITS))
    marked = placed.join(F.broadcast(blocks), "_block")
    word = F.get("_words", (F.floor(place / WORD) % BLOCK).cast("int"))
    return marked.select(*df.columns, (F.getbit(word, (place % WORD).cast("int")) == 1).alias("_repeats")), found.get["rows"] or 0


def dedup_in_place(df: DataFrame, rows: int) -> DataFrame:
    """The rows of :func:`dedup_rows`, for large tables of which few rows repeat.

    Rows that no other row equals stay in the task that reads them; only the others are moved to
    meet their copies.  ``df``, which has ``rows`` rows at most, is read three times, which moves
    far less than one exchange of it.
    """
    marked, repeats = _marked(df, rows)
    single, several = (marked.where(F.col("_repeats") == found).drop("_repeats") for found in (False, True))
    met = several.withColumn(PLACE, F.hash(F.lit(0), *df.columns)).repartition(1 + repeats // TASK_ROWS, PLACE)
    return single.union(met.dropDuplicates().drop(PLACE))


def _ordering(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None):
    rest = list(order) if order is not None else [c for c in df.columns if c not in keys]
    return [F.col(c).asc_nulls_last() for c in rest]


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key: the smallest on ``order`` (default: the remaining
    columns in table order), ascending with NULLs last.

    The ``row_number() == 1`` filter lets Spark place a group limit before the
    shuffle, so a hot key ships at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*_ordering(df, keys, order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], newest: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Keep per key the row with the greatest ``newest`` (NULL lowest), ties
    broken by the smallest remaining columns (NULLs last)."""
    rest = order if order is not None else [c for c in df.columns if c not in keys and c != newest]
    w = Window.partitionBy(*keys).orderBy(
        F.col(newest).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def impute_group_mean(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill missing ``column`` values with the mean of present values of the
    same ``keys``; it stays NULL when the group has none, and NaN never remains.

    Means are aggregated (partially, map-side) and joined back rather than
    computed over a window, so a hot group is never sorted in one task.
    """
    present = F.when(~is_missing(df, column), F.col(column))
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    means = df.groupBy(*renamed).agg(F.avg(present).alias("_mean"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.join(means, cond, "left")
    filled = F.when(is_missing(df, column), F.col("_mean")).otherwise(F.col(column))
    return joined.select(*[filled.alias(column) if c == column else F.col(c) for c in df.columns])


def filter_year(df: DataFrame, date_column: str, year: int | None = None) -> DataFrame:
    """Rows whose date falls in ``year``; by default the latest year present.

    The default year is one scalar aggregate; the filter is then a literal date
    range that reaches the scan as a pushed filter.
    """
    if year is None:
        year = df.agg(F.max(F.year(date_column))).first()[0]
        if year is None:
            return df.where(F.lit(False))
    start, end = f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    c = F.col(date_column)
    return df.where((c >= F.to_date(F.lit(start))) & (c < F.to_date(F.lit(end))))

