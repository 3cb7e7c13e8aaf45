"""Import the raw CSV files of a scrape: null marks, multi-line text, faulty records.

Records are read as text under the declared schema and then typed field by field.  A
record with too few or too many fields, or with a field that its type cannot hold,
goes to a quarantine with its raw text; all others become typed tables.  A file with
quoted line breaks cannot be cut safely, so each file is read by one task: deliver
large scrapes as many files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from ..sources.store import publish_table, publish_together

log = logging.getLogger(__name__)

#: Field texts that stand for a missing value, besides an empty field.
NULL_MARKS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
              "1.#QNAN", "-1.#QNAN", "NULL", "null", "None"]

RAW, PROBLEM, NULL_FIELDS = "_record", "_problem", "_null_fields"


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of header CSV files, typed, and what is wrong with it.

    Adds ``_problem`` (``fields`` for a wrong number of fields, ``type`` for a field
    that cannot be read as its type, null for a good record), ``_record`` (raw text of
    a record with a wrong number of fields; for ``type``, its fields as JSON) and
    ``_null_fields``.  Unreadable fields are null.  A header that does not match the
    schema's column names and order is an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(RAW, T.StringType())])
    read = (spark.read.schema(texts)
            .options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", enforceSchema=False, mode="PERMISSIVE",
                     columnNameOfCorruptRecord=RAW, columnPruning=False, ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False, emptyValue="")
            .csv(path))
    names = [f.name for f in schema]
    read = read.withColumns({n: F.when(~F.col(n).isin("", *NULL_MARKS), F.col(n)) for n in names})

    def typed(field: T.StructField) -> Column:
        return F.col(field.name) if isinstance(field.dataType, T.StringType) else F.col(field.name).try_cast(field.dataType)

    unreadable = F.lit(False)
    for f in schema:
        unreadable = unreadable | (F.col(f.name).isNotNull() & typed(f).isNull())
    problem = F.when(F.col(RAW).isNotNull(), "fields").when(unreadable, "type")
    raw = F.coalesce(RAW, F.when(unreadable, F.to_json(F.struct(*names))))
    nulls = sum((F.col(n).isNull().cast("int") for n in names), F.lit(0))
    return read.select(*[typed(f).alias(f.name) for f in schema], problem.alias(PROBLEM), raw.alias(RAW), nulls.alias(NULL_FIELDS))


def import_scrape(spark: SparkSession, files: dict[str, tuple[str, T.StructType, str]]) -> DataFrame:
    """Import several kinds of files; ``files`` maps a table's name to path, schema
    and main text column.

    Accepted records become the typed tables ``imported/<name>``, faulty ones
    ``quarantine/<name>`` with problem and raw text, and the counts of records read,
    accepted and quarantined the table ``reports/csv_import``.  Returns one row per
    record: ``source, id, problem, text, null_fields``, the last two null for faulty
    records.
    """
    accepted, faulty, summary, counts = {}, {}, None, []
    for name, (path, schema, text) in files.items():
        records = cut_lineage(read_raw_csv(spark, path, schema))
        good = F.col(PROBLEM).isNull()
        accepted[name] = records.where(good).select(*[f.name for f in schema])
        faulty[name] = records.where(~good).select("id", F.col(PROBLEM).alias("problem"), F.col(RAW).alias("record"))
        total, kept = records.agg(F.count("*"), F.count_if(good)).first()
        counts.append((name, total, kept, total - kept))
        log.info("%s: %d records read, %d accepted, %d quarantined", *counts[-1])
        rows = records.select(F.lit(name).alias("source"), "id", F.col(PROBLEM).alias("problem"), F.when(good, F.col(text)).alias("text"),
                              F.when(good, F.col(NULL_FIELDS)).alias("null_fields"))
        summary = rows if summary is None else summary.unionByName(rows)
    publish_together(spark, accepted, "imported")
    publish_together(spark, faulty, "quarantine")
    publish_table(spark, spark.createDataFrame(counts, "source string, read long, accepted long, quarantined long"), "reports", "csv_import")
    return summary
