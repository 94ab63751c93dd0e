"""Where rows come from and where they go: source tables, warehouse and messages."""

from flightmart.sources.messages import (
    AIRLINE_TOPIC,
    json_messages,
    publish_kafka,
    publish_text,
    read_published_text,
)
from flightmart.sources.tables import (
    JdbcSource,
    ParquetSource,
    count_rows,
    missing_columns,
    range_predicates,
    range_read_options,
    require_columns,
    source_schema_check,
    with_declared_types,
)
from flightmart.sources.warehouse import JdbcWarehouse, ParquetWarehouse, declared_select

__all__ = [
    "AIRLINE_TOPIC",
    "JdbcSource",
    "JdbcWarehouse",
    "ParquetSource",
    "ParquetWarehouse",
    "count_rows",
    "declared_select",
    "json_messages",
    "missing_columns",
    "publish_kafka",
    "publish_text",
    "range_predicates",
    "range_read_options",
    "read_published_text",
    "require_columns",
    "source_schema_check",
    "with_declared_types",
]
