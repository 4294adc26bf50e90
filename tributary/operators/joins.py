"""Joins: keyed joins of every type, strict/lenient dimension lookups, the
pair-sum self join, and the IPv4 range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Join type spellings accepted by `join_keys`, grouped by meaning.
JOIN_TYPES = {
    "inner": "inner",
    "outer": "full", "full": "full", "fullouter": "full", "full_outer": "full",
    "left": "left", "leftouter": "left", "left_outer": "left",
    "right": "right", "rightouter": "right", "right_outer": "right",
    "semi": "left_semi", "leftsemi": "left_semi", "left_semi": "left_semi",
    "anti": "left_anti", "leftanti": "left_anti", "left_anti": "left_anti",
}


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared column names; each key appears once in the result.

    Null keys never match. In full and right joins the key columns are
    coalesced from both sides, so unmatched right rows keep their keys.
    """
    kind = JOIN_TYPES.get(how.lower())
    if kind is None:
        raise ValueError(f"unknown join type {how!r}")
    return left.join(right, list(keys), kind)


def join_on_condition(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join on an arbitrary condition keeping both sides' columns (many to many)."""
    return left.join(right, condition, JOIN_TYPES.get(how.lower(), how))


def dimension_labels(dim: DataFrame, key: str, label: str) -> DataFrame:
    """One row per key with the greatest label among its rows.

    Picking `max` makes a repeated key deterministic and guarantees that a
    lookup never multiplies the rows it is joined to.
    """
    return dim.groupBy(key).agg(F.max(label).alias(label))


def lookup_labels(
    fact: DataFrame,
    roles: Sequence[tuple[str, DataFrame, str, str, str]],
    on_missing: str = "error",
) -> DataFrame:
    """Replace code columns with dimension labels without shuffling the fact.

    `roles` lists (fact_column, dimension, dim_key, dim_label, output_name); the
    same dimension may serve several roles. Each dimension is reduced to one
    label per key, so Spark can join the fact side map-side where they are small. With `on_missing='error'` a code that has no dimension row fails
    the job; with `'null'` it gets a null label. The check is a filter, so it
    runs whatever columns the caller later reads.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    out = fact
    found_flags = []
    reduced_cache: dict[tuple[int, str, str], DataFrame] = {}
    for i, (fact_col, dim, dim_key, dim_label, out_name) in enumerate(roles):
        cache_key = (id(dim), dim_key, dim_label)
        if cache_key not in reduced_cache:
            reduced_cache[cache_key] = dimension_labels(dim, dim_key, dim_label)
        found = f"__found_{i}"
        lookup = reduced_cache[cache_key].select(
            F.col(dim_key).alias(f"__key_{i}"),
            F.col(dim_label).alias(out_name),
            F.lit(True).alias(found),
        )
        out = out.join(lookup, out[fact_col] == lookup[f"__key_{i}"], "left").drop(f"__key_{i}")
        found_flags.append((fact_col, found))
    if on_missing == "error":
        missing = None
        message = F.lit("lookup_labels: code without a dimension row: ")
        for fact_col, found in found_flags:
            miss = F.col(found).isNull()
            missing = miss if missing is None else (missing | miss)
        detail = F.concat_ws(
            ", ",
            *[F.when(F.col(found).isNull(), F.concat(F.lit(f"{fc}="), F.coalesce(F.col(fc), F.lit("<null>"))))
              for fc, found in found_flags],
        )
        out = out.where(F.when(missing, F.raise_error(F.concat(message, detail))).otherwise(F.lit(True)))
    return out.drop(*[found for _, found in found_flags])


def join_keeping(small: DataFrame, large: DataFrame, key: str, large_key: str) -> DataFrame:
    """Every row of `small` with each matching row of `large`, or with nulls if it has none.

    An outer join that keeps the small side can't send that side to every task, so
    Spark would shuffle the large one. Here matches come from an inner join, which can,
    and rows without a match from the distinct keys of the large side.
    """
    matched = small.join(large, small[key] == large[large_key])
    present = large.select(F.col(large_key).alias(key)).distinct()
    unmatched = small.join(present, key, "left_anti").select(*[small[c] for c in small.columns], *[F.lit(None).cast(f.dataType).alias(f.name) for f in large.schema])
    return matched.union(unmatched)


def pair_sum_counts(df: DataFrame, col: str, target: int, allow_self: bool = True) -> DataFrame:
    """Count ordered pairs of rows whose values in `col` add up to `target`.

    Counting per value first keeps the self join at one row per distinct value,
    so repeated values never multiply rows: pairs = sum over v of
    count(v) * count(target - v). With `allow_self` a row may pair with itself
    (rows carry no identity); without it, a value equal to half the target
    pairs only with other rows. Returns one row (pairs bigint, found boolean).
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("long").alias("v")).agg(F.count("*").alias("n"))
    other = counts.select(F.col("v").alias("w"), F.col("n").alias("m"))
    joined = counts.join(other, F.col("w") == F.lit(target) - F.col("v"))
    per_value = F.col("n") * F.col("m")
    if not allow_self:
        per_value = F.when(F.col("v") == F.col("w"), F.col("n") * (F.col("n") - 1)).otherwise(per_value)
    return joined.agg(F.coalesce(F.sum(per_value), F.lit(0)).cast("long").alias("pairs")).select(
        "pairs", (F.col("pairs") > 0).alias("found")
    )


# IPv4 space is split into /16 buckets for the range join: each range is listed
# under every bucket it touches, so non-overlapping ranges add at most one row
# per bucket (65,536) beyond their own count.
IP_BUCKET_BITS = 16
# Stands for a missing number and lies below every range. The key of the range join is then never null, so Spark
# adds no null test to the rows before it, for which it would work out each row's number once more.
NO_NUMBER = -(2**63)


def range_lookup(
    df: DataFrame,
    num_col: str,
    ranges: DataFrame,
    low: str = "ip_from",
    high: str = "ip_to",
    value_cols: Sequence[str] = ("country",),
    bucket_bits: int = IP_BUCKET_BITS,
) -> DataFrame:
    """Left range join: attach `value_cols` of the range with low <= num <= high.

    Ranges must not overlap, so at most one applies and rows never multiply.
    A plain BETWEEN join plans as a nested loop; joining on a bucket key
    (`num >> bucket_bits`) first turns it into a hash join with a residual
    BETWEEN. Rows whose number is null or in no range keep null values.
    """
    bucketed = (
        ranges.where(F.col(low).isNotNull() & F.col(high).isNotNull() & (F.col(low) <= F.col(high)))
        .select(
            F.col(low).alias("__low"),
            F.col(high).alias("__high"),
            *[F.col(c).alias(f"__v_{c}") for c in value_cols],
            F.explode(
                F.sequence(F.shiftright(F.col(low), bucket_bits), F.shiftright(F.col(high), bucket_bits))
            ).alias("__bucket"),
        )
    )
    num = F.col("__probe")
    probe = df.withColumn("__probe", F.coalesce(F.col(num_col), F.lit(NO_NUMBER)))
    joined = probe.join(
        bucketed,
        (F.shiftright(num, bucket_bits) == F.col("__bucket")) & (num >= F.col("__low")) & (num <= F.col("__high")),
        "left",
    )
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.col(f"__v_{c}").alias(c) for c in value_cols],
    )
