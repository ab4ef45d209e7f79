"""Run analyst SQL over the tables, with bound parameters instead of pasted literals."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS, Source, read_table

NOT_THERE = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")


def query_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and views of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def sql_query(spark: SparkSession, source: Source, text: str, **params) -> DataFrame:
    """Run ``text`` over the tables of ``source``; ``:name`` markers are bound from ``params``.

    Binding (``spark.sql(text, args=...)``) keeps values out of the SQL text, so
    a date or id cannot change the statement and the plan is built once. Only tables
    whose names stand in the text are looked for, so the others need not exist. The
    query has a session of its own and leaves no views in the caller's.
    """
    session = query_session(spark)
    for name in SCHEMAS:
        if re.search(rf"\b{name}\b", text, re.IGNORECASE):
            try:
                read_table(session, source, name).createOrReplaceTempView(name)
            except AnalysisException as error:
                if error.getCondition() not in NOT_THERE:
                    raise  # a table that isn't there may just be a word; if not, the query names it
    return session.sql(text, args=params or None)
