"""Pair each document with its successor by id, using one shuffle and no global window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lead

from firmatlas.llm.documents import deduplicate_by_id, select_texts

RANGES_PER_PARTITION = 16
MAX_RANGES = 1 << 16


def with_successors(documents: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text`` and derived columns, plus the next document's non-id columns as ``next_<name>``.

    The last document wraps around to the first, so a single document is its own successor. Each derived column is
    computed once for both uses. Null text is treated as empty, ids are deduplicated with ``deduplicate_by_id``,
    and empty input returns no rows.
    """
    window = Window.partitionBy("range").orderBy("borrowed", "doc_id")
    lead_cols = {
        f"next_{name}": lead(name).over(window) for name in ("text", *derived_cols)
    }
    paired_df = (
        _partition_by_id_range(select_texts(deduplicate_by_id(documents)))
        .withColumns(derived_cols)
        .withColumns(lead_cols)
    )
    return paired_df.where("NOT borrowed").drop("borrowed", "range")


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Partition by id range in one shuffle. Each range also gets a ``borrowed`` copy of the next range's first row."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    percentiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    quantiles_expr = (
        f"percentile_approx(doc_id, array({percentiles}), {10 * num_ranges})"
    )
    min_id, quantiles = texts.selectExpr("min(doc_id)", quantiles_expr).first()
    lower_bounds = sorted({min_id or 0, *(quantiles or [])})
    bounds_expr = f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
    )
    step_expr = f"if(get({bounds_expr}, found + step) <= doc_id, found + step, found)"
    range_index_expr = (
        f"aggregate(array({search_steps}), 0, (found, step) -> {step_expr})"
    )
    replicate_expr = f"explode(if(get({bounds_expr}, home) = doc_id, array(false, true), array(false))) AS borrowed"
    replicated_df = texts.withColumn("home", expr(range_index_expr)).selectExpr(
        "*", replicate_expr
    )
    keyed_df = replicated_df.selectExpr(
        "doc_id",
        "text",
        "borrowed",
        f"pmod(home - int(borrowed), {len(lower_bounds)}) AS range",
    )
    return keyed_df.repartition(num_partitions, "range")
