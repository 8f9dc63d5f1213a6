import datetime as dt

from pyspark.sql import types as T

FACT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("fact_time", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)
LABEL_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("label_time", T.TimestampNTZType()),
    ]
)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def facts_df(spark, rows):
    """rows: (entity, attribute, value, 'yyyy-MM-dd HH:mm:ss', seq)"""
    return spark.createDataFrame([(e, a, v, ts(t) if t else None, s) for e, a, v, t, s in rows], FACT_SCHEMA)


def labels_df(spark, rows):
    """rows: (label_id, entity, 'yyyy-MM-dd HH:mm:ss')"""
    return spark.createDataFrame([(i, e, ts(t) if t else None) for i, e, t in rows], LABEL_SCHEMA)


def by_id(df, key="label_id"):
    return {r[key]: r.asDict() for r in df.collect()}
