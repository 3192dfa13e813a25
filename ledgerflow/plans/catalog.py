"""Product catalogue refresh: categories, products and their variants.

Products above an id bound with a known category are deduplicated by product
number (the lowest id wins: a min over an ordering struct, partially
aggregated), image paths become absolute URLs, and variants are kept only for
surviving products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import bounded_broadcast

MIN_GOODS_ID = 158
PRODUCT_COLUMNS = ["goods_id", "goods_no", "category_id", "category_name", "img_url"]
VARIANT_COLUMNS = ["sub_goods_id", "goods_id", "goods_no", "model", "price", "img_url"]


def absolute_url(base: str, path: Column) -> Column:
    """``base + path``; a NULL path stays NULL."""
    return F.concat(F.lit(base), path)


def surviving_products(categories: DataFrame, products: DataFrame, base_url: str,
                       min_id: int = MIN_GOODS_ID) -> DataFrame:
    """One product per ``goods_no``: ids above ``min_id`` whose category exists, lowest id first."""
    cats = bounded_broadcast(categories.select("category_id", "category_name").dropDuplicates(["category_id"]))
    known = products.where(F.col("goods_id") > min_id).join(cats, "category_id", "inner")
    best = known.groupBy("goods_no").agg(
        F.min(F.struct("goods_id", "category_id", "category_name", "img_url")).alias("b"))
    return best.select(F.col("b.goods_id").alias("goods_id"), "goods_no", F.col("b.category_id").alias("category_id"),
                       F.col("b.category_name").alias("category_name"),
                       absolute_url(base_url, F.col("b.img_url")).alias("img_url"))


def surviving_variants(products: DataFrame, variants: DataFrame, base_url: str,
                       drop_childless: bool = False) -> DataFrame:
    """Variants of the surviving ``products`` (which already carry absolute URLs);
    a product without variants yields one all-NULL row unless ``drop_childless``."""
    v = variants.select("sub_goods_id", F.col("goods_id").alias("_gid"), "model", "price",
                        F.col("img_url").alias("_vimg"), F.lit(True).alias("_hit"))
    how = "inner" if drop_childless else "left"
    j = products.select("goods_id", "goods_no").join(v, F.col("goods_id") == F.col("_gid"), how)
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("sub_goods_id", F.when(hit, F.col("goods_id")).alias("goods_id"),
                    F.when(hit, F.col("goods_no")).alias("goods_no"), "model", "price",
                    absolute_url(base_url, F.col("_vimg")).alias("img_url"))


@dataclass
class Catalog:
    categories: DataFrame
    products: DataFrame
    variants: DataFrame


def refresh(categories: DataFrame, products: DataFrame, variants: DataFrame, base_url: str,
            min_id: int = MIN_GOODS_ID, drop_childless: bool = False) -> Catalog:
    """Rebuild the three catalogue tables."""
    kept = surviving_products(categories, products, base_url, min_id)
    return Catalog(categories, kept, surviving_variants(kept, variants, base_url, drop_childless))


def write_catalog(catalog: Catalog, root: str) -> None:
    """Empty and refill the category, product and variant tables."""
    catalog.categories.write.mode("overwrite").parquet(f"{root}/category")
    catalog.products.write.mode("overwrite").parquet(f"{root}/goods")
    catalog.variants.write.mode("overwrite").parquet(f"{root}/sub_goods")
