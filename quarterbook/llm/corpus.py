"""Steps that the corpus operators share: reading, storing and keeping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.session import run_dir
from quarterbook.sources.tables import read_table

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` (doc_id, text, lang, source, n_chars)."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back.

    Cuts lineage in a way that outlives lost executors, and gives later joins
    the table's true size. Each call writes a new folder. With ``free_shuffles``,
    Spark frees the disk that the shuffles took as soon as the rows are written.
    """
    path, conf = run_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key(text: Column) -> Column:
    """A digest that tells apart rows that share one document id."""
    return F.md5(text)


def keep_rows(docs: DataFrame, keepers: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``keepers`` (doc_id, row_key), all columns.

    Rows that repeat both id and text count as one: a single one stays.
    """
    names = docs.columns
    key = keepers.select(F.col("doc_id").alias("__id"), F.col("row_key").alias("__key"))
    rows = docs.withColumn("__row", row_key(whole_text(text_col)))
    joined = rows.join(key, rows[id_col].eqNullSafe(key["__id"]) & (rows["__row"] == key["__key"]), "left_semi")
    once = Window.partitionBy(id_col, "__row").orderBy(F.lit(1))
    return joined.withColumn("__n", F.row_number().over(once)).where("__n = 1").select(*names)
