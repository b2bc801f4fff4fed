"""Schemas of the raw inputs, the clean tables, the quarantine tables and the mart."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw inputs: every column is text except ord, the row's position in load order.
RAW = {
    "brand": "brand_id string, brand string, ord bigint",
    "category": "category_id string, category_name string, ord bigint",
    "product": "product_id string, name_short string, category_id string, pricing_line_id string, brand_id string, ord bigint",
    "stock": "available_on string, product_id string, pos string, available_quantity string, cost_per_item string, ord bigint",
    "stores": "pos string, pos_name string",
    "transaction": (
        "transaction_id string, product_id string, pos string, recorded_on string, quantity string, "
        "price string, price_full string, order_type_id string"
    ),
}

# Clean layer (dds).
CLEAN = {
    "brand": "brand_id int, brand string",
    "category": "category_id string, category_name string",
    "product": "product_id int, name_short string, category_id string, pricing_line_id int, brand_id int",
    "stores": "pos string, pos_name string",
    "stock": "available_on timestamp_ntz, product_id int, pos string, available_quantity decimal(10,5), cost_per_item decimal(10,2)",
    "transaction": (
        "transaction_id string, product_id int, pos string, recorded_on timestamp_ntz, quantity int, "
        "price decimal(10,2), price_full decimal(10,2), order_type_id string"
    ),
}

CLEAN_KEYS = {
    "brand": ["brand_id"],
    "category": ["category_id"],
    "product": ["product_id"],
    "stores": ["pos"],
    "stock": ["available_on", "product_id", "pos"],
    "transaction": ["transaction_id", "product_id", "pos"],
}

# Quarantine layer (error): raw text of the clean columns plus the reason code.
ERROR = {
    name: ", ".join(f"{col.split()[0]} string" for col in CLEAN[name].split(", ")) + f", {name}_error_type string"
    for name in CLEAN
}

MART = (
    "date timestamp_ntz, product_id int, name_short string, category_name string, brand string, "
    "pos_name string, quantity int, available_quantity int, sale decimal(10,2), price decimal(10,2), "
    "revenue decimal(10,2), cost_per_item decimal(10,2), load_date timestamp_ntz"
)

ERROR_TYPES = "error_id string, error_type string"

# Delivered files: one row per file, and the records that could not be read.
FILES = "file_id bigint, delivered_on date, file_name string, content binary"
MALFORMED = "file_id bigint, file_name string, delivered_on date, record string"

# Clean receipt lines loaded from files, with the file that first brought them.
LINE_ARRIVAL = "delivered_on date, file_id bigint"

# The seven reason codes and their descriptions as shown on the quality dashboard.
ERROR_TYPE_ROWS = [
    ("misc", "Прочие"),
    ("dup_idx", "Дубликат-индекс"),
    ("dup_val", "Дубликат-значение"),
    ("inc_val", "Некорректное значение"),
    ("inc_vlim", "Некорректное значение (ограничение 40 символов)"),
    ("empty", "Пустое значение"),
    ("missing", "Отсутствует связь между таблицами из-за нехватки ключей"),
]

# Entities in load order: dimensions first, then products, then the two facts.
ENTITIES = ["brand", "category", "stores", "product", "stock", "transaction"]


def struct(ddl: str) -> StructType:
    """A StructType from a DDL column list."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(", ")]
