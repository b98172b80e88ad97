"""Sort order within the files of built tables, enabling data skipping for queries on one activity or town.

Parquet stores min/max statistics and a dictionary per row group, and min/max statistics per page. Sorting makes
these selective, and small row groups make them fine-grained. Sorting within partitions needs no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmatlas.sources.warehouse import Draft, Warehouse

ROW_GROUP_ROWS = 100_000

CLUSTERING_KEYS = {
    # Sort by is_active, then by town. A single packed key sorts several times faster than two columns.
    "enriched_establishments": ("shiftleft(bigint(is_active), 32) + town_key",),
    "mart_competition": ("activity_key", "town_key"),
    "mart_market_area": ("activity_key", "town_key"),
    "mart_dynamics": ("activity_key", "town_key"),
    "mart_survival": ("activity_key", "state"),
    "mart_sector_employment": ("class_code", "town_key"),
}


def write_clustered_draft(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> Draft:
    sorted_df = df.sortWithinPartitions(*map(expr, CLUSTERING_KEYS[table_name]))
    write_options = {"parquet.block.row.count.limit": str(ROW_GROUP_ROWS)}
    return warehouse.draft(
        table_name,
        sorted_df,
        save=lambda writer, folder: writer.save(folder, **write_options),
    )
