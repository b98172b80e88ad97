"""Comparing two large tables that are expected to be nearly equal.

Each row is reduced to its keys and a 64-bit digest. The digests are summed per bucket, one side's positive and the
other's negative, so the sums need no order and a task sends at most one for each bucket. Only the rows of buckets
that do not cancel are shuffled and compared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import fingerprint, literal, named
from firmatlas.operators.frames import stacked
from firmatlas.sources.storage import materialize

# Sixteen bits of a digest pick its bucket. The rest are summed in two halves, which no number of rows overflows.
BUCKET = "digest & 65535"
CHECKSUMS = {
    "rows": "sum(sign)",
    "low": "sum(sign * (shiftright(digest, 16) & 16777215))",
    "high": "sum(sign * shiftright(digest, 40))",
}


def table_difference(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sides: tuple[str, str] = ("left_only", "right_only"),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compare two tables as multisets of rows, nulls being equal, and count each side's surplus per key.

    Both tables are computed once, into a ``store`` of their digests.
    """
    if left.dtypes != right.dtypes:
        raise ValueError(
            f"cannot compare tables of different schemas: {left.dtypes} and {right.dtypes}"
        )
    digest = f"{fingerprint(left.columns)} AS digest"
    signed = (
        table.selectExpr(*keys, digest, f"{sign} AS sign")
        for table, sign in ((left, 1), (right, -1))
    )
    digests = store(stacked(signed)).selectExpr("*", f"{BUCKET} AS bucket")
    unequal = (
        digests.groupBy("bucket")
        .agg(*named(**CHECKSUMS))
        .where(" OR ".join(f"{own} <> 0" for own in CHECKSUMS))
    )
    return (
        digests.join(unequal.hint("broadcast"), "bucket", "left_semi")
        .groupBy(*keys, "digest")
        .agg(*named(balance="sum(sign)"))
        .where("balance <> 0")
        .groupBy(
            *keys,
            *named(side=f"if(balance > 0, {literal(sides[0])}, {literal(sides[1])})"),
        )
        .agg(*named(surplus="sum(abs(balance))"))
    )
