"""Declared schemas of the input tables and a loader that applies them.

Columns are resolved by name and typed up front, so an empty input still gives
an empty, typed DataFrame and no job pays for schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    # loyalty points
    "point_rule": "rule_id string, special_flag int, rule_name string, source_table string, cust_pk string, "
    "point_rule string, rule_cycle string, rule_state string, version string, desp string, create_time timestamp_ntz",
    "point_prop": "prop_id string, rule_id string, special_flag int, source_table string, point_flag string, "
    "operation string, date_key string, prop_key string, compare string, prop_value string, prop_state string, "
    "desp string",
    "deposit_flow": "serial_no string, cust_no string, acct_no string, trans_dt date, trans_amt decimal(18,2), "
    "fund_term int, trans_code string, chnl_code string, prod_type string, memo string, load_ts timestamp_ntz, "
    "shard string",
    "cust_info": "cust_no string, cust_name string, cre_dt date, br_no string",
    "black_list": "cust_no string, black_type string, black_dt date, remark string",
    "point_detail": "sys_serial_no string, occur_date string, occur_time string, points_type string, "
    "cust_no string, points_val bigint, status string, timestamp string, remark string, bak2 string, "
    "validity string",
    "point_account": "cust_no string, validity string, cust_name string, points_val bigint, timestamp string, "
    "bak1 string, bak2 string",
    "job_log": "job_id string, batch_id string, rule_id string, special_flag int, repetition int, "
    "data_date string, start_time timestamp_ntz, end_time timestamp_ntz, result string",
    "readiness": "data_date string, prepared string, calculated string",
    # click statistics
    "link_clicks": "daystr date, cityname string, mark_type string, click_count bigint",
    "button_clicks": "day date, cityname string, classname string, click_count bigint",
    "buried_dict": "id bigint, purpose string, trigger string, cityname string, event_name string, "
    "mark_type string",
    # citations
    "papers": "ut string, ti string, so string, c1 string, tc string, py string",
    # shared tables used as raw material
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Timestamps are stored without a time zone (wall-clock values); they are read
# as timestamp_ntz so no result depends on the session time zone.

# Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, NBSP, Ogham space,
# the U+2000..U+200A spaces, line and paragraph separators, narrow NBSP,
# medium mathematical space and the ideographic space.
WHITE_SPACE_CLASS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Selecting ``columns`` here keeps the Parquet ``ReadSchema`` narrow.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every string column, keeping column order and types."""
    cols = [
        strip_ws(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def load_source_table(spark: SparkSession, tables_dir: str, name: str = "deposit_flow") -> DataFrame:
    """A source table read with its declared schema, every string field stripped of white space."""
    return trim_strings(read_table(spark, tables_dir, name))


LOAD_SOURCE_TABLE_SQL = """
SELECT {cols} FROM deposit_flow
""".format(cols=", ".join(
    f"regexp_replace({c}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS {c}"
    if c in ("serial_no", "cust_no", "acct_no", "trans_code", "chnl_code", "prod_type", "memo", "shard") else c
    for c in ["serial_no", "cust_no", "acct_no", "trans_dt", "trans_amt", "fund_term", "trans_code", "chnl_code",
              "prod_type", "memo", "load_ts", "shard"]))
