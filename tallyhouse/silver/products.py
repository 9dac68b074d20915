"""The product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif

from tallyhouse.functions.cells import (
    integer,
    is_non_empty,
    number,
    raw,
    text,
    time,
    extract_translation,
)
from tallyhouse.operators.reading import ColumnSpecs, parse_columns

_VARIANT_COLUMNS: ColumnSpecs = {
    "id_produk": (integer, "id"),
    "id_template_produk": (integer, "product_tmpl_id"),
    "kode_produk": (text, "default_code"),
    "barcode": (text, "barcode"),
}
_TEMPLATE_COLUMNS: ColumnSpecs = {
    "nama_produk": (text, "name"),
    "tipe_detail_produk": (text, "detailed_type"),
    "tipe_produk": (text, "type"),
    "id_kategori": (integer, "categ_id"),
    "id_uom": (integer, "uom_id"),
    "harga_jual": (number, "list_price"),
    "boleh_dijual_raw": (raw, "sale_ok"),
    "boleh_dibeli_raw": (raw, "purchase_ok"),
    "aktif_raw": (raw, "active"),
}
_VARIANT_TIMESTAMP_COLUMNS: ColumnSpecs = {
    "dibuat_pada_produk": (time, "create_date"),
    "diubah_pada_produk": (time, "write_date"),
}
_TEMPLATE_TIMESTAMP_COLUMNS: ColumnSpecs = {
    "dibuat_pada_template": (time, "create_date"),
    "diubah_pada_template": (time, "write_date"),
}


def product_dimension(variants: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join variants to their template attributes. Inactive variants and those without a template are kept."""
    typed_variants = parse_columns(
        variants.filter(is_non_empty("id")),
        {**_VARIANT_COLUMNS, **_VARIANT_TIMESTAMP_COLUMNS},
    )
    typed_templates = parse_columns(
        templates,
        {
            "id_template_produk": (integer, "id"),
            **_TEMPLATE_COLUMNS,
            **_TEMPLATE_TIMESTAMP_COLUMNS,
        },
    )
    joined = typed_variants.join(typed_templates, "id_template_produk", "left")
    return joined.select(
        *_VARIANT_COLUMNS,
        *_TEMPLATE_COLUMNS,
        *_VARIANT_TIMESTAMP_COLUMNS,
        *_TEMPLATE_TIMESTAMP_COLUMNS
    )


def build_product_labels(products: DataFrame, language: str) -> DataFrame:
    """Return each product's name in ``language`` and the ``[code] name`` label used in reports."""
    code = concat(lit("["), "kode_produk", lit("]"))
    return (
        products.filter(col("id_produk").isNotNull())
        .select(
            "id_produk",
            "kode_produk",
            extract_translation("nama_produk", language).alias("name"),
        )
        .withColumn("label", nullif(concat_ws(" ", code, "name"), lit("")))
    )


def build_product_catalog(products: DataFrame, language: str = "en_US") -> DataFrame:
    """Deduplicate to one ``(id_produk, product_name, id_kategori)`` row per product, taking the minimum name and category."""
    return (
        products.filter(col("id_produk").isNotNull())
        .groupBy("id_produk")
        .agg(
            F.min(extract_translation("nama_produk", language, or_first=False)).alias(
                "product_name"
            ),
            F.min("id_kategori").alias("id_kategori"),
        )
    )
