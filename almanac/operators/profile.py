"""Data-quality and descriptive profile of a fact table.

Every operator is a distributed aggregate over the facts; only one-row
results or bounded tables (a handful of members, 50 bins) come back. The
measure column is cleaned once: NaN is treated like NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.columns import (
    COMPARABLE_TYPES,
    clean_measure,
    month_label,
    month_start,
    strip_blank,
)
from almanac.operators.quantiles import exact_quantiles
from almanac.session import checkpoint_root

DERIVED_COLUMNS = ("month",)


class OneRowPart(NamedTuple):
    """A one-row profile section: aggregate expressions and the projection that finishes it.

    Aliases are unique across parts, so any set of parts can share one
    ``agg`` (one scan of the facts); ``finish`` turns the aggregated row into
    the section's rows.
    """

    aggs: list
    finish: Callable[[DataFrame], DataFrame]


def run_part(facts: DataFrame, part: OneRowPart) -> DataFrame:
    return part.finish(facts.agg(*part.aggs))


def _double(v):
    return F.lit(v).cast("double")


def table_shape_part(facts: DataFrame) -> OneRowPart:
    n_cols = len(facts.columns)
    n_src = len([c for c in facts.columns if c not in DERIVED_COLUMNS])
    return OneRowPart(
        [F.count(F.lit(1)).alias("shape_rows")],
        lambda wide: wide.select(
            F.col("shape_rows").alias("rows"), F.lit(n_cols).alias("columns"), F.lit(n_src).alias("source_columns")
        ),
    )


def table_shape(facts: DataFrame) -> DataFrame:
    return run_part(facts, table_shape_part(facts))


def null_counts_part(facts: DataFrame) -> OneRowPart:
    exprs = []
    for i, f in enumerate(facts.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"nulls_{i}"))
    names = [f.name for f in facts.schema.fields]

    def finish(wide: DataFrame) -> DataFrame:
        cols = [F.col(f"nulls_{i}") for i in range(len(names))]
        total = sum(cols[1:], cols[0])
        pairs = [F.struct(F.lit(n).alias("column_name"), c.alias("missing")) for n, c in zip(names, cols)]
        pairs.append(F.struct(F.lit("ALL").alias("column_name"), total.alias("missing")))
        return wide.select(F.inline(F.array(*pairs)))

    return OneRowPart(exprs, finish)


def null_counts(facts: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in double columns) and in total."""
    return run_part(facts, null_counts_part(facts))


def _fingerprint_value(df: DataFrame, name: str) -> Column:
    """The column as grouping compares it: -0.0 and 0.0 are one value (NaN hashes alike already)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0).cast(df.schema[name].dataType)).otherwise(c)
    return c


# A bit map of hashes: 8,192 blocks of 512 words of 64 bits, 32 MB in all.
BLOCK_BITS, WORD_BITS = 13, 9


def _map_place(fingerprint: str) -> tuple[Column, Column, Column]:
    """The block, the word in it and the bit of that word that stand for a 64-bit hash in the bit map."""
    top = lambda bits: F.shiftrightunsigned(fingerprint, 64 - bits)
    word = top(BLOCK_BITS + WORD_BITS).bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    return top(BLOCK_BITS), word, top(BLOCK_BITS + WORD_BITS + 6).bitwiseAND(F.lit(63)).cast("int")


def _bit_map(hashes: DataFrame, fingerprint: str) -> DataFrame:
    """``block, words``: the bit map in which the bits of ``hashes`` are set."""
    block, word, bit = _map_place(fingerprint)
    placed = hashes.select(block.alias("block"), word.alias("word"), bit.alias("bit"))
    words = placed.groupBy("block", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("by_word")
    every = F.transform(F.sequence(F.lit(0), F.lit((1 << WORD_BITS) - 1)), lambda i: F.coalesce(F.try_element_at("by_word", i), F.lit(0).cast("long")))
    return words.groupBy("block").agg(by_word).select("block", every.alias("words"))


def repeated_combinations(df: DataFrame, columns, broadcast_rows: int = 2_000_000) -> DataFrame:
    """``*columns, c`` for every combination of ``columns`` held by more than one row, exactly.

    A first pass shuffles only a 64-bit hash of each row and keeps the hashes
    seen more than once. A second pass groups the rows that have one of them
    by their full values, so equal hashes can never merge two distinct
    combinations. Up to ``broadcast_rows`` such hashes are broadcast
    themselves; of more, a bit map of bounded size is, which lets few other
    rows through. Rows that are surely single are thus never shuffled whole.
    Grouping treats NULL = NULL and NaN = NaN.
    """
    columns = list(columns)
    marked = df.select(
        *[F.col(f"`{c}`") for c in columns], F.xxhash64(*[_fingerprint_value(df, c) for c in columns]).alias("_fp")
    )
    checkpoint_root(df.sparkSession)
    hashes = marked.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_fp").checkpoint()
    if hashes.count() <= broadcast_rows:
        rows = marked.join(F.broadcast(hashes), "_fp", "left_semi")
    else:
        block, word, bit = _map_place("_fp")
        mapped = marked.join(F.broadcast(_bit_map(hashes, "_fp")), block == F.col("block"))
        rows = mapped.filter(F.getbit(F.get("words", word), bit) == 1)
    counted = rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("c"))
    return counted.filter(F.col("c") > 1)


def exact_duplicates(facts: DataFrame) -> DataFrame:
    """Rows beyond the first of each identical row, and how many rows repeat.

    Grouping keys treat NULL = NULL and NaN = NaN; see ``repeated_combinations``.
    """
    counted = repeated_combinations(facts, facts.columns)
    return counted.agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("c") > 1).cast("long").alias("groups"),
    )


def zero_negative_part(measure: str = "travellers") -> OneRowPart:
    y = clean_measure(measure)
    return OneRowPart(
        [
            F.count_if(y == 0).alias("zn_zeros"),
            F.count(F.lit(1)).alias("zn_n"),
            F.count_if(y < 0).alias("zn_negatives"),
        ],
        lambda wide: wide.select(
            F.col("zn_zeros").alias("zeros"),
            F.try_divide(100.0 * F.col("zn_zeros"), F.col("zn_n")).alias("pct_zeros"),
            F.col("zn_negatives").alias("negatives"),
        ),
    )


def zero_negative_counts(facts: DataFrame, measure: str = "travellers") -> DataFrame:
    return run_part(facts, zero_negative_part(measure))


def moments_part(measure: str = "travellers") -> OneRowPart:
    """Count, mean, sample sd, min and max of the measure's valid values (``mo_*``)."""
    x = clean_measure(measure)
    return OneRowPart(
        [
            F.count(x).alias("mo_n"),
            F.avg(x).alias("mo_mean"),
            F.stddev_samp(x).alias("mo_sd"),
            F.min(x).alias("mo_lo"),
            F.max(x).alias("mo_hi"),
        ],
        lambda wide: wide.select("mo_n", "mo_mean", "mo_sd", "mo_lo", "mo_hi"),
    )


def moments_of(row) -> dict:
    """The ``n, mean, sd, lo, hi`` of an aggregated row holding ``moments_part``."""
    return {k: row[f"mo_{k}"] for k in ("n", "mean", "sd", "lo", "hi")}


def measure_values(facts: DataFrame, measure: str = "travellers") -> DataFrame:
    """The measure's valid values (not NULL, not NaN) as column ``x``."""
    return facts.select(clean_measure(measure).alias("x")).filter(F.col("x").isNotNull())


def tukey_outliers(
    facts: DataFrame, measure: str = "travellers", k: float = 1.5, quartiles=None
) -> DataFrame:
    """Upper Tukey fence from exact quartiles and the values strictly above it.

    ``quartiles`` may pass exact (q1, q3) already computed, e.g. by ``describe_measure``.
    """
    values = measure_values(facts, measure)
    q1, q3 = quartiles if quartiles is not None else exact_quantiles(values, "x", [0.25, 0.75])
    return _fence_counts(values, q1, q3, k)


def approx_tukey_outliers(
    facts: DataFrame, measure: str = "travellers", k: float = 1.5, accuracy: int = 100_000
) -> DataFrame:
    """The upper fence from approximate quartiles (rank error at most n / accuracy).

    The quartiles come from ``percentile_approx`` (a mergeable sketch); the
    outlier count against the resulting fence is exact.
    """
    values = measure_values(facts, measure)
    q = values.agg(F.percentile_approx("x", [0.25, 0.75], accuracy).alias("q")).first()["q"]
    q1, q3 = (q[0], q[1]) if q else (None, None)
    return _fence_counts(values, q1, q3, k)


def _fence_counts(values: DataFrame, q1, q3, k: float) -> DataFrame:
    lit = _double
    fence = None if q1 is None else q3 + k * (q3 - q1)
    return values.agg(
        F.count_if(F.col("x") > lit(fence)).alias("outliers"), F.count("x").alias("_n")
    ).select(
        lit(q1).alias("q1"),
        lit(q3).alias("q3"),
        lit(fence).alias("fence"),
        F.col("outliers").cast("long").alias("outliers"),
        F.try_divide(100.0 * F.col("outliers"), F.col("_n")).alias("pct_outliers"),
    )


def rows_per_year(facts: DataFrame) -> DataFrame:
    return facts.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def describe_measure(facts: DataFrame, measure: str = "travellers", stats=None, quartiles=None) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of the valid values.

    The moments come from one aggregate (or ``stats``, a ``moments_of`` dict
    already computed); the quartiles from distributed narrowing (or
    ``quartiles``). The one-row result is built from those values, so the
    facts are not scanned again for it.
    """
    values = measure_values(facts, measure)
    if stats is None:
        stats = moments_of(facts.agg(*moments_part(measure).aggs).first())
    qs = quartiles if quartiles is not None else exact_quantiles(values, "x", [0.25, 0.5, 0.75], stats=stats)
    one = facts.sparkSession.range(1)
    return one.select(
        F.lit(stats["n"]).cast("long").alias("n"),
        _double(stats["mean"]).alias("mean"),
        _double(stats["sd"]).alias("sd"),
        _double(stats["lo"]).alias("min"),
        _double(qs[0]).alias("q25"),
        _double(qs[1]).alias("median"),
        _double(qs[2]).alias("q75"),
        _double(stats["hi"]).alias("max"),
    )


def max_row_context(facts: DataFrame, measure: str = "travellers") -> DataFrame:
    """The row holding the largest valid measure; ties to the earliest month, then members.

    ``orderBy(...).limit(1)`` plans as a per-partition top-1 and a merge.
    """
    y = clean_measure(measure)
    month = month_start("year", "month_no")
    best = (
        facts.select(
            y.alias("travellers"),
            "entry_mode",
            "border_post",
            "country",
            "traveller_type",
            "residence_group",
            month.alias("month"),
        )
        .filter(F.col("travellers").isNotNull())
        .orderBy(
            F.desc("travellers"),
            F.asc("month"),
            F.asc_nulls_first("border_post"),
            F.asc_nulls_first("country"),
            F.asc_nulls_first("traveller_type"),
            F.asc_nulls_first("residence_group"),
        )
        .limit(1)
    )
    return best.select(
        "travellers",
        "entry_mode",
        "border_post",
        "country",
        "traveller_type",
        month_label("month").alias("period"),
    )


def member_totals(facts: DataFrame, column: str, measure: str = "travellers") -> DataFrame:
    """Measure total per non-NULL member (exact string) of ``column``."""
    return (
        facts.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("member"))
        .agg(F.coalesce(F.sum(clean_measure(measure)), F.lit(0.0)).alias("total"))
    )


def category_shares(facts: DataFrame, column: str, measure: str = "travellers") -> DataFrame:
    """Total per member with its percent of all members' total, ranked.

    The share and the rank are windows over the member table (one row per
    distinct member of one dimension), never over the facts.
    """
    return shares_of(member_totals(facts, column, measure))


def shares_of(totals: DataFrame) -> DataFrame:
    """``member, total, pct, rank`` from a ``member, total`` table of one dimension."""
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("total"), F.asc("member"))
    return totals.select(
        "member",
        "total",
        F.try_divide(100.0 * F.col("total"), F.sum("total").over(everything)).alias("pct"),
        F.row_number().over(ranked).alias("rank"),
    )


def top_categories(facts: DataFrame, column: str, k: int = 3, measure: str = "travellers") -> DataFrame:
    """The ``k`` largest members; pct is of the total over all members, before the limit."""
    return category_shares(facts, column, measure).filter(F.col("rank") <= k)


def break_evidence(
    facts: DataFrame,
    cut_year: int = 2023,
    column: str = "country",
    category_column: str = "traveller_type",
    category: str = "Viajero",
    measure: str = "travellers",
) -> DataFrame:
    """Distinct members before and from a cut year, and one category's totals either side."""
    return run_part(facts, break_evidence_part(cut_year, column, category_column, category, measure))


def break_category_sums(
    cut_year: int = 2023, category_column: str = "traveller_type", category: str = "Viajero", measure: str = "travellers"
) -> list:
    """One category's totals in the year before the cut and in the cut year (``br_prior``, ``br_cut``)."""
    y = clean_measure(measure)
    is_cat = F.col(category_column) == category
    return [
        F.coalesce(F.sum(F.when(is_cat & (F.col("year") == cut_year - 1), y)), F.lit(0.0)).alias("br_prior"),
        F.coalesce(F.sum(F.when(is_cat & (F.col("year") == cut_year), y)), F.lit(0.0)).alias("br_cut"),
    ]


def break_evidence_part(
    cut_year: int = 2023,
    column: str = "country",
    category_column: str = "traveller_type",
    category: str = "Viajero",
    measure: str = "travellers",
) -> OneRowPart:
    return OneRowPart(
        [
            F.count_distinct(F.when(F.col("year") < cut_year, F.col(column))).alias("br_before"),
            F.count_distinct(F.when(F.col("year") >= cut_year, F.col(column))).alias("br_after"),
            *break_category_sums(cut_year, category_column, category, measure),
        ],
        lambda wide: wide.select(
            F.lit(cut_year).alias("cut_year"),
            F.col("br_before").cast("long").alias("countries_before"),
            F.col("br_after").cast("long").alias("countries_after"),
            F.col("br_prior").alias("viajero_prior"),
            F.col("br_cut").alias("viajero_cut"),
        ),
    )


REPEATED_KEY_COLUMNS = ("year", "month_no", "entry_mode", "border_post", "country", "traveller_type")


def repeated_keys(facts: DataFrame, keys=REPEATED_KEY_COLUMNS) -> DataFrame:
    """Key combinations occurring more than once, and the rows they hold."""
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    # Narrow, low-cardinality keys: the map-side partial aggregate already shrinks the rows,
    # so one grouping beats the fingerprint pass used for whole rows.
    counted = facts.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    rep = counted.filter(F.col("c") > 1)
    return rep.agg(
        F.count(F.lit(1)).cast("long").alias("repeated_combinations"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows_in_repeated"),
    )


def sentinel_audit(facts: DataFrame, column: str = "region_two", sentinel: str = "0") -> DataFrame:
    """Rows whose stripped value equals the unassigned sentinel, their share and years."""
    return run_part(facts, sentinel_part(column, sentinel))


def sentinel_part(column: str = "region_two", sentinel: str = "0") -> OneRowPart:
    marked = strip_blank(column) == sentinel
    return OneRowPart(
        [
            F.count_if(marked).alias("sn_rows"),
            F.count(F.lit(1)).alias("sn_n"),
            F.sort_array(F.collect_set(F.when(marked, F.col("year")))).alias("sn_years"),
        ],
        lambda wide: wide.select(
            F.col("sn_rows").cast("long").alias("rows"),
            F.try_divide(100.0 * F.col("sn_rows"), F.col("sn_n")).alias("pct"),
            F.col("sn_years").cast("array<int>").alias("years"),
        ),
    )


def base_year_impact(
    facts: DataFrame,
    base_year: int = 2019,
    years=(2020, 2021),
    types=COMPARABLE_TYPES,
    measure: str = "travellers",
) -> DataFrame:
    """Comparable totals of later years as a percent of a base year; empty when the base is 0."""
    # Only the base and later years contribute, so the year filter reaches the scan.
    comp = facts.filter(
        F.col("traveller_type").isin(list(types)) & F.col("year").isin([base_year, *years])
    )
    return run_part(comp, base_year_impact_part(base_year, years, types, measure))


def base_year_impact_part(
    base_year: int = 2019, years=(2020, 2021), types=COMPARABLE_TYPES, measure: str = "travellers"
) -> OneRowPart:
    y = clean_measure(measure)
    comparable = F.col("traveller_type").isin(list(types))
    aggs = [F.coalesce(F.sum(F.when(comparable & (F.col("year") == base_year), y)), F.lit(0.0)).alias("im_base")]
    aggs += [
        F.coalesce(F.sum(F.when(comparable & (F.col("year") == yr), y)), F.lit(0.0)).alias(f"im_{yr}")
        for yr in years
    ]
    rows = F.array(*[F.struct(F.lit(yr).alias("year"), F.col(f"im_{yr}").alias("total")) for yr in years])

    def finish(wide: DataFrame) -> DataFrame:
        return (
            wide.filter(F.col("im_base") != 0)
            .select(F.col("im_base").alias("base"), F.inline(rows))
            .select(
                "year",
                F.lit(base_year).alias("base_year"),
                "base",
                "total",
                (100.0 * F.col("total") / F.col("base")).alias("pct"),
            )
        )

    return OneRowPart(aggs, finish)


def log_bounds_part(measure: str = "travellers") -> OneRowPart:
    """Smallest and largest ln(1 + measure) (``lh_lo``, ``lh_hi``)."""
    x = F.log1p(clean_measure(measure))
    return OneRowPart(
        [F.min(x).alias("lh_lo"), F.max(x).alias("lh_hi")], lambda wide: wide.select("lh_lo", "lh_hi")
    )


def log_histogram(
    spark: SparkSession, facts: DataFrame, bins: int = 50, measure: str = "travellers", bounds=None
) -> DataFrame:
    """Equal-width bins of ln(1 + measure); every bin listed, empty ones with count 0.

    ``bounds`` may pass (lo, hi) already aggregated with ``log_bounds_part``.
    """
    y = clean_measure(measure)
    xs = facts.select(F.log1p(y).alias("x")).filter(F.col("x").isNotNull())
    if bounds is None:
        b = facts.agg(*log_bounds_part(measure).aggs).first()
        bounds = (b["lh_lo"], b["lh_hi"])
    lo, hi = bounds
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select(
            "bin",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("count"),
        )
    w = (hi - lo) / bins
    if w > 0:
        idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    else:
        idx = F.lit(0)
    counts = xs.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def period_totals(facts: DataFrame, types=COMPARABLE_TYPES, measure: str = "travellers") -> DataFrame:
    """Monthly totals, overall and for comparable types, only for months with rows."""
    y = clean_measure(measure)
    return facts.groupBy(month_start("year", "month_no").alias("month")).agg(
        F.coalesce(F.sum(y), F.lit(0.0)).alias("total"),
        F.coalesce(
            F.sum(F.when(F.col("traveller_type").isin(list(types)), y)), F.lit(0.0)
        ).alias("comparable"),
    )


def year_month_counts(facts: DataFrame, types=COMPARABLE_TYPES, measure: str = "travellers") -> DataFrame:
    """``year, month_no, rows, total, comparable`` per (year, month number) present.

    A table of at most years x 12 groups from which both the rows per year and the monthly
    totals follow, so one grouping of the facts serves both.
    """
    y = clean_measure(measure)
    return facts.groupBy("year", "month_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).alias("total"),
        F.sum(F.when(F.col("traveller_type").isin(list(types)), y)).alias("comparable"),
    )


def rows_per_year_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year").agg(F.sum("rows").alias("rows"))


def period_totals_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy(month_start("year", "month_no").alias("month")).agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("comparable"), F.lit(0.0)).alias("comparable"),
    )


def dimension_member_sums(facts: DataFrame, columns, measure: str = "travellers", extra_sets=()) -> DataFrame:
    """Measure sums per member of each of several dimensions, from one grouping-sets pass.

    ``extra_sets`` adds further grouping sets over the same columns (e.g. a dimension by a
    flag); ``gid`` tells the sets apart.
    """
    columns = list(columns)
    y = clean_measure(measure)
    return facts.groupingSets([[c] for c in columns] + [list(e) for e in extra_sets], *columns).agg(
        F.sum(y).alias("total"), F.grouping_id().alias("gid")
    )


def member_totals_by_dimension(sets: DataFrame, columns) -> dict:
    """``{column: member, total}`` split out of ``dimension_member_sums`` over ``columns``."""
    columns = list(columns)
    out = {}
    for i, c in enumerate(columns):
        # grouping_id has one bit per column absent from the set, the first column highest.
        gid = sum(1 << (len(columns) - 1 - j) for j in range(len(columns)) if j != i)
        out[c] = sets.filter((F.col("gid") == gid) & F.col(c).isNotNull()).select(
            F.col(c).alias("member"), F.coalesce(F.col("total"), F.lit(0.0)).alias("total")
        )
    return out


def member_impact(
    facts: DataFrame,
    column: str = "entry_mode",
    base_year: int = 2019,
    years=(2020, 2021),
    measure: str = "travellers",
    all_label: str = "ALL",
) -> DataFrame:
    """Later-year totals as percent of a base year, per member and overall (all traveller types).

    Only the base and later years are summed, so that filter reaches the scan; every member
    of the whole table still gets a row (zeros when it has no rows in those years), from a
    separate distinct over the one member column.
    """
    y = clean_measure(measure)
    sums = [
        F.coalesce(F.sum(F.when(F.col("year") == base_year, y)), F.lit(0.0)).alias("base")
    ] + [
        F.coalesce(F.sum(F.when(F.col("year") == yr, y)), F.lit(0.0)).alias(f"y{yr}")
        for yr in years
    ]
    in_years = facts.filter(F.col("year").isin([base_year, *years]))
    agg = in_years.rollup(column).agg(*sums, F.grouping_id().alias("gid"))
    agg = agg.filter((F.col("gid") == 1) | F.col(column).isNotNull())
    members = facts.filter(F.col(column).isNotNull()).select(column).distinct()
    overall = F.lit(all_label)
    labelled = agg.select(
        F.when(F.col("gid") == 1, overall).otherwise(F.col(column)).alias("member"),
        "base",
        *[F.col(f"y{yr}") for yr in years],
    )
    # A global aggregate always yields one row, so the overall key exists even when no row
    # falls in the years (a rollup over no rows has no grand-total group).
    keys = members.select(F.col(column).alias("member")).unionByName(
        members.agg(F.count(F.lit(1)).alias("n")).select(overall.alias("member"))
    )
    full = keys.join(labelled, "member", "left").select(
        "member",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["base", *[f"y{yr}" for yr in years]]],
    )
    return full.select(
        "member",
        "base",
        *[F.col(f"y{yr}") for yr in years],
        *[F.try_divide(100.0 * F.col(f"y{yr}"), F.col("base")).alias(f"pct_{yr}") for yr in years],
    )
