"""Table access and storage locations.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``. Only the columns an operator
selects are read (Parquet projection) and filters on plain columns reach the scan.

Outputs of whole jobs go below a *work root*: the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller passes another location. Every run writes into a
fresh sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` as configured for the cluster, or the checkpoint folder set on the
    session. With neither, a folder beside the warehouse's tables is used, which all machines share too.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    shared = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "textpulse-work")
    spark.sparkContext.setCheckpointDir(shared)
    return shared


def new_output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder ``<base or work root>/<job>/<run id>`` for the outputs of one run."""
    root = base or os.path.join(work_root(spark), "textpulse-output")
    return os.path.join(root, job, uuid.uuid4().hex[:12])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return a DataFrame that reads it back (cuts the lineage)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Schema of labelled corpus files exchanged as text (one file per disaster type and split).
LABELLED_CORPUS_SCHEMA = "tweet_id BIGINT, tweet_text STRING, class_label STRING"
# Where a path names type and split: fire_train.tsv, or a folder of that name with part files.
CORPUS_FILE = r"([^/=]+)_([^/_]+)\.tsv(?:/[^/]*)?$"
# A file with quoted line breaks is read by one task, so written files are kept to this size.
ROWS_PER_FILE = 1_000_000
# Quotes inside quoted values are doubled, so backslashes are plain characters.
_QUOTING = {"header": True, "quote": '"', "escape": '"'}


def read_delimited(spark: SparkSession, path: str, schema: str = LABELLED_CORPUS_SCHEMA, sep: str = "\t") -> DataFrame:
    """Read tab- (or otherwise) separated text files with a header under an explicit schema.

    Quoted values may hold separators, line breaks and doubled quotes. An empty field is null, and a quoted
    empty one is an empty text. Folders are searched for files at any depth. Nothing is inferred: columns are
    typed by ``schema``, and values that do not parse become null, so a malformed row is kept and shows up in
    the null checks.
    """
    # The reader turns a field into null if it equals this value, so no text may have it.
    null = uuid.uuid4().hex
    return (spark.read.schema(schema).options(**_QUOTING, sep=sep, nullValue=null, emptyValue="", multiLine=True, mode="PERMISSIVE",
                                              recursiveFileLookup=True).csv(path))


def read_corpus_files(spark: SparkSession, path: str, schema: str = LABELLED_CORPUS_SCHEMA, sep: str = "\t",
                      names: str = CORPUS_FILE) -> DataFrame:
    """All corpus files below a folder as one table, with disaster_type and split from the name of each row's file.

    ``names`` finds the two in the path. Both are null for files with other names.
    """
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = lambda group: F.nullif(F.regexp_extract(file, names, group), F.lit(""))
    rows = read_delimited(spark, path, schema, sep)
    return rows.select(*rows.columns, found(1).alias("disaster_type"), found(2).alias("split"))


def read_typed_corpus(spark: SparkSession, paths: dict[tuple[str, str], str],
                      schema: str = LABELLED_CORPUS_SCHEMA, sep: str = "\t") -> DataFrame:
    """Union of corpus files keyed by (disaster_type, split), each tagged with its type and split."""
    parts = [read_delimited(spark, p, schema, sep).withColumn("disaster_type", F.lit(t)).withColumn("split", F.lit(s))
             for (t, s), p in sorted(paths.items())]
    if not parts:
        raise ValueError("no corpus files given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_delimited(df: DataFrame, path: str, sep: str = "\t", partition_by: list[str] | None = None) -> None:
    """Write a table as separated text with a header; array and struct columns become JSON text.

    ``read_delimited`` gets every value back: nulls are written as empty fields, empty texts as quoted ones.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map")
            else F.col(f.name) for f in df.schema.fields]
    writer = df.select(*cols).write.mode("errorifexists").options(
        **_QUOTING, sep=sep, emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=ROWS_PER_FILE)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)


def write_corpus_files(corpus: DataFrame, path: str) -> None:
    """Write tweet_id, tweet_text and class_label to one ``<disaster_type>_<split>.tsv`` for each type and split."""
    named = corpus.withColumn("file", F.concat_ws("", "disaster_type", F.lit("_"), "split", F.lit(".tsv")))
    write_delimited(named.select("tweet_id", "tweet_text", "class_label", "file"), path, partition_by=["file"])
