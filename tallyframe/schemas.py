"""Declared schemas of the customer and purchase records.

The positional layouts follow the delivered text files: six customer fields
and five transaction fields, in this order.
"""

from pyspark.sql import types as T

CUSTOMER_FIELDS = ["id", "name", "age", "gender", "country_code", "salary"]
PURCHASE_FIELDS = ["trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc"]

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.FloatType()),
])

PURCHASES = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("trans_total", T.FloatType()),
    T.StructField("trans_num_items", T.IntegerType()),
    T.StructField("trans_desc", T.StringType()),
])

PURCHASES_TIMED = T.StructType(PURCHASES.fields + [
    T.StructField("trans_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
