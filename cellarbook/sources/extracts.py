"""The three raw extracts read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellarbook import schemas
from cellarbook.config import join_path
from cellarbook.operators.clean import typed_projection
from cellarbook.sources.workbook import scan_workbooks

EXTRACT_TABLES = {"erp": "erp_products", "links": "sku_links", "web": "web_posts"}
DECLARED = {"erp": schemas.RAW_ERP, "links": schemas.RAW_LINKS, "web": schemas.RAW_WEB}


@dataclass(frozen=True)
class Extracts:
    """The raw ERP product sheet, the link sheet and the web post export."""

    erp: DataFrame
    links: DataFrame
    web: DataFrame

    def items(self):
        return (("erp", self.erp), ("links", self.links), ("web", self.web))


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Validate an extract against its declared schema.

    A missing column raises at once; a value that cannot take its declared
    type fails the job when it runs.  Extra columns are dropped.  Values are
    otherwise unchanged (NaN prices stay as given).
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"extract lacks declared columns {missing}")
    same = all(have[f.name] == f.dataType for f in declared.fields)
    if same:
        return df.select(*declared.fieldNames())
    # Only the clean tables turn NaN into NULL.
    return typed_projection(df, declared, keep_nan=True)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table named ``table`` inside ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """The three raw extracts of ``data_dir`` conformed to their schemas."""
    frames = {
        k: conform(read_table(spark, data_dir, name), DECLARED[k]) for k, name in EXTRACT_TABLES.items()
    }
    return Extracts(**frames)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated order lines of ``data_dir`` conformed to their schema."""
    return conform(read_table(spark, data_dir, "sales_lines"), schemas.RAW_SALES)


def read_workbooks(spark: SparkSession, erp: str, links: str, web: str) -> Extracts:
    """The three extracts straight from their folders of workbooks.

    A missing folder or column raises and a cell that does not fit its type
    fails the job.  Every row keeps its workbook and sheet row.  Each workbook
    is decoded in one task, so write the result out before reading it again.
    """
    folders = {"erp": erp, "links": links, "web": web}
    lineage = {field.name for field in schemas.LINEAGE}
    sheets = {key: T.StructType([f for f in declared.fields if f.name not in lineage]) for key, declared in DECLARED.items()}
    return Extracts(**{key: conform(scan_workbooks(spark, folder, sheets[key]), DECLARED[key]) for key, folder in folders.items()})
