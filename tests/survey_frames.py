"""Raw survey rows for tests."""

from datetime import datetime

from cohortline.schema import RAW_SCHEMA

def raw_frame(spark, rows, header, source_file="test.csv"):
    """Raw survey rows from CSV-like tuples: header names the answer columns given."""
    records = []
    for i, values in enumerate(rows, start=1):
        given = dict(zip(header, values))
        record = [source_file, i, datetime(2031, 1, 1, 0, 0, i % 60)]
        record += [given.get(c) for c in RAW_SCHEMA.fieldNames()[3:]]
        records.append(tuple(record))
    return spark.createDataFrame(records, RAW_SCHEMA)
