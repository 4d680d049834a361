"""Writers: whole-table replacement, month-partition replacement, published tables, CSV and GeoJSON files."""

from heatcast.sinks.published import publish, published, store_of
from heatcast.sinks.tables import (ensure_partitioned_table, overwrite_partitions, replace_table,
                                   table_exists, write_csv)

__all__ = ["ensure_partitioned_table", "overwrite_partitions", "publish", "published", "replace_table", "store_of",
           "table_exists", "write_csv"]
