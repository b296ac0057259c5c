"""CSV records as arrays of cells, whatever their number and order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the cell behind it: quoted with inner quotes doubled, or plain.
CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'


def csv_cells(record: Column) -> Column:
    """The cells of one CSV record as text, or null if its quotes don't match.

    Quoted cells may hold commas, quotes and line breaks.  An empty cell is
    ``''``, quoted or not.  A byte order mark in front is left out.
    """
    text = F.concat(F.lit(","), F.regexp_replace(record, "^﻿", ""))
    written = F.regexp_extract_all(text, F.lit(CELL_PATTERN), F.lit(1))
    length = F.aggregate(written, F.lit(0), lambda total, cell: total + F.length(cell) + 1)
    plain = F.transform(written, lambda cell: F.when(
        cell.startswith('"'), F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')))
        .otherwise(cell))
    return F.when(length == F.length(text), plain)


def cell_of(name: str, header: str = "header", cells: str = "cells") -> Column:
    """The cell under ``name`` in the record's own header; null if it is empty or there is no such column."""
    place = F.array_position(header, name).cast("int")
    cell = F.get(F.col(cells), place - 1)
    return F.when((place > 0) & (cell != ""), cell)
