"""Schemas of the records the jobs read and write."""

from pyspark.sql import types as T

# The tower export: 14 columns bound by position, in this order.
TOWER_COLUMNS = [
    "radio", "mcc", "net", "area", "cell", "unit", "lon", "lat",
    "range", "samples", "changeable", "created", "updated", "averageSignal",
]

TOWER = T.StructType(
    [T.StructField("radio", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ["mcc", "net", "area", "cell", "unit"]]
    + [T.StructField("lon", T.FloatType()), T.StructField("lat", T.FloatType())]
    + [T.StructField(c, T.LongType()) for c in
       ["range", "samples", "changeable", "created", "updated", "averageSignal"]]
)

# Identity of one physical tower across reports.
TOWER_KEY = ["radio", "mcc", "net", "area", "cell"]

TEXT_LINE = T.StructType([T.StructField("text", T.StringType())])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

CENTROID = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

ASSIGNMENT = T.StructType([
    T.StructField("centroid", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("occurences", T.LongType()),
])

# Headers written above CSV outputs; the word-count header keeps the spelling readers expect.
WORD_COUNT_HEADER = "word,occurences"
ASSIGNMENT_HEADER = "centroid,lon,lat"
