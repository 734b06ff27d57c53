"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from basketflow.session import run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later jobs start from the written rows: a lost executor costs a reread, not
    a recomputation, and row numbers given before the write stay fixed.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_rows(rows: DataFrame, chars: int, text: str = "text") -> list[Row]:
    """The first rows whose texts have at most ``chars`` characters in all."""
    taken, total = [], 0
    for row in rows.toLocalIterator():
        total += len(row[text] or "")
        if total > chars:
            break
        taken.append(row)
    return taken
