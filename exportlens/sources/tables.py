"""Reading the loaded all-text tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_COLUMNS = ("Id", "Full_Name", "Address", "age", "gender", "Latitude", "Longitude",
                    "Email_Adress")
ORDER_COLUMNS = ("Id", "Order_Datetime", "Order_Status", "Order_Total", "Items", "Total_sales",
                 "Order_Count", "Rating", "Average_Rating")

CUSTOMERS_TABLE = "customer_export"
ORDERS_TABLE = "order_export"
DELIVERIES_TABLE = "export_files"
REEXPORTS_TABLE = "folder_reexports"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (columns pruned lazily by Spark)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def loaded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS_TABLE)


def loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS_TABLE)
