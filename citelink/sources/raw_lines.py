"""Parsers for raw input lines: labelled pairs, citation edges, paper records.

Raw lines arrive as a table ``(line_id, kind, line)``: ``pair`` lines are
space-delimited ``src dst label``, ``edge`` lines are tab-delimited
``src<TAB>dst`` with ``#`` comment lines, and ``node`` records are CSV
(``id,year,title,authors,journal,abstract``) whose quoted fields may hold
commas, doubled quotes and line breaks.

Each line is parsed with ``from_csv`` against a declared all-string
schema (no header, no inference), then every field is converted by a
strict rule: an id is one or more ASCII digits that fit the type, a
label is a plain decimal number.  Anything else becomes null, so a
reader never fails on bad input; ``malformed_lines`` says which lines
are incomplete and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.sources.tables import PAPERS_SCHEMA

# ``\z`` is the very end; ``$`` would let a line break follow.
INTEGER = r"^[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Field layouts, declared as strings and converted field by field.
PAIR_FIELDS = "src_id STRING, dst_id STRING, label STRING"
EDGE_FIELDS = "src_id STRING, dst_id STRING"
NODE_FIELDS = "paper_id STRING, pub_year STRING, title STRING, authors STRING, journal STRING, abstract STRING"

# Parsing options.  The NUL quote character switches quoting off for the
# plain space- and tab-delimited lines.
PAIR_OPTIONS = {"sep": " ", "quote": "\u0000", "mode": "PERMISSIVE"}
EDGE_OPTIONS = {"sep": "\t", "quote": "\u0000", "mode": "PERMISSIVE"}
# An empty unquoted field is null and a quoted one an empty string, so the
# two read as different values.
NODE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
                "nullValue": "\u0000", "emptyValue": ""}

# A quoted node field starts a field and runs to the next lone quote (or
# to the end of an unterminated record).  Possessive repeats keep the regex
# engine from going one call deeper with every character of a long field.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'


def _int(field: Column, type_name: str = "bigint") -> Column:
    """ASCII digits that fit ``type_name``; anything else is null."""
    return F.when(field.rlike(INTEGER), field.try_cast(type_name))


def _decimal(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL), field.try_cast("double"))


def _lines(raw: DataFrame, kind: str) -> DataFrame:
    return raw.where(F.col("kind") == kind)


def parse_pairs(raw: DataFrame) -> DataFrame:
    """``pair`` lines as ``line_id, src_id, dst_id, label``, one row per line."""
    f = F.from_csv(F.col("line"), PAIR_FIELDS, PAIR_OPTIONS)
    return _lines(raw, "pair").select(
        "line_id",
        _int(f.getField("src_id")).alias("src_id"),
        _int(f.getField("dst_id")).alias("dst_id"),
        _decimal(f.getField("label")).alias("label"),
    )


def is_edge_comment(line: Column) -> Column:
    return line.startswith("#")


def parse_edges(raw: DataFrame) -> DataFrame:
    """``edge`` lines as ``line_id, src_id, dst_id``; comment and empty lines give no row."""
    f = F.from_csv(F.col("line"), EDGE_FIELDS, EDGE_OPTIONS)
    return (
        _lines(raw, "edge")
        .where(~is_edge_comment(F.col("line")) & (F.col("line") != ""))
        .select(
            "line_id",
            _int(f.getField("src_id")).alias("src_id"),
            _int(f.getField("dst_id")).alias("dst_id"),
        )
    )


def parse_nodes(raw: DataFrame) -> DataFrame:
    """``node`` records as ``line_id`` plus the six typed papers columns."""
    f = F.from_csv(F.col("line"), NODE_FIELDS, NODE_OPTIONS)
    return _lines(raw, "node").select(
        "line_id",
        _int(f.getField("paper_id")).alias("paper_id"),
        _int(f.getField("pub_year"), "int").alias("pub_year"),
        *[f.getField(c).alias(c) for c in ("title", "authors", "journal", "abstract")],
    )


def _not_int(c: Column) -> Column:
    return c.isNull() | ~c.rlike(INTEGER)


def _field_count(kind: Column, line: Column) -> Column:
    plain_sep = F.when(kind == "pair", F.lit(" ")).otherwise(F.lit("\t"))
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.when(kind == "node", F.size(F.split(unquoted, ",", -1))).otherwise(
        F.size(F.split(line, plain_sep, -1))
    )


def malformed_reason() -> Column:
    """Why a raw line cannot be parsed completely, or null when it can.

    Reasons, first match wins: 'empty', 'field_count', 'bad_id',
    'bad_label', 'bad_year'.  Edge comment lines are never malformed.
    """
    kind, line = F.col("kind"), F.col("line")
    pair = F.from_csv(line, PAIR_FIELDS, PAIR_OPTIONS)
    edge = F.from_csv(line, EDGE_FIELDS, EDGE_OPTIONS)
    node = F.from_csv(line, NODE_FIELDS, NODE_OPTIONS)
    expected = F.when(kind == "pair", 3).when(kind == "edge", 2).otherwise(6)
    bad_id = (
        F.when(kind == "pair", _not_int(pair.getField("src_id")) | _not_int(pair.getField("dst_id")))
        .when(kind == "edge", _not_int(edge.getField("src_id")) | _not_int(edge.getField("dst_id")))
        .otherwise(_not_int(node.getField("paper_id")))
    )
    label = pair.getField("label")
    bad_label = (kind == "pair") & (label.isNull() | ~label.rlike(DECIMAL))
    year = node.getField("pub_year")
    bad_year = (kind == "node") & (year != "") & ~year.rlike(INTEGER)
    reason = (
        F.when(line == "", "empty")
        .when(_field_count(kind, line) != expected, "field_count")
        .when(bad_id, "bad_id")
        .when(bad_label, "bad_label")
        .when(bad_year, "bad_year")
    )
    known = kind.isin("pair", "edge", "node") & ~((kind == "edge") & is_edge_comment(line))
    return F.when(known, reason)


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Lines the readers cannot parse completely, with the first reason."""
    return raw.select("line_id", "kind", malformed_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def read_pair_file(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read headerless delimited labelled-pair files with a declared schema."""
    return spark.read.csv(path, schema="src_id BIGINT, dst_id BIGINT, label DOUBLE", sep=sep,
                          header=False, mode="PERMISSIVE")


def read_edge_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read headerless edge-list files; '#' lines are comments."""
    return spark.read.csv(path, schema="src_id BIGINT, dst_id BIGINT", sep=sep, header=False,
                          comment="#", mode="PERMISSIVE")


def read_node_file(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headerless CSV paper records.  ``multi_line`` allows quoted line
    breaks but stops Spark from splitting a file across tasks."""
    return spark.read.csv(path, schema=PAPERS_SCHEMA, sep=",", quote='"', escape='"', header=False,
                          multiLine=multi_line, mode="PERMISSIVE")
