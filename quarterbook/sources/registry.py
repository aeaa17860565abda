"""The operator registry as published: a ';'-separated Latin-1 CSV with a header.

Its headers vary in case and suffix, so the three columns the jobs use are
found by prefix (``REGISTRO``, ``NOME_FANTASIA``, ``MODALIDADE``, first rule
wins) and renamed to ``REGISTRO_OPERADORA``, ``Nome_Fantasia`` and
``Modalidade``; every other column keeps its name.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import null_tokens_to_null, strip
from ..operators.relational import canonicalize_columns
from ..plans.enrichment import REGISTRY_HEADER_RULES
from .tables import read_headed_csv

# Column of a delivered file: the start of its upper-cased header, or all of it.
DELIVERY_PREFIXES = {"REGISTRO": "registro_operadora", "NOME_FANTASIA": "nome_fantasia", "MODALIDADE": "modalidade"}
DELIVERY_HEADERS = {"CNPJ": "cnpj", "RAZAO_SOCIAL": "razao_social", "LOGRADOURO": "logradouro", "CIDADE": "cidade", "UF": "uf"}
MISSING = 2**31   # beyond the end of any row
ROWS_PER_BATCH = 8192
DELIVERY_COLUMNS = ("registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade", "logradouro", "cidade", "uf")


def scan_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry's CSV file, or a folder of them, as text columns and canonicalise the three headers.

    Each file's columns are found by its own header.

    The operator id is read as a whole number; a text that is not one gives
    NULL, which never joins.
    """
    raw = read_headed_csv(spark, path, sep=";", encoding="ISO-8859-1", escape='"', multiLine="true",
                          rename=lambda df: canonicalize_columns(df, REGISTRY_HEADER_RULES))
    ident = strip("REGISTRO_OPERADORA")
    return raw.withColumn("REGISTRO_OPERADORA",
                            F.when(ident.rlike(r"^[0-9]+$"), ident.try_cast("bigint")))


def as_operators(registry: DataFrame) -> DataFrame:
    """A canonicalised registry in the shape of the ``operators`` table the jobs read."""
    return registry.select(F.col("REGISTRO_OPERADORA").alias("registro_operadora"),
                           F.col("Nome_Fantasia").alias("nome_fantasia"),
                           F.col("Modalidade").alias("modalidade"))


def newest_delivery(files: DataFrame) -> DataFrame:
    """The files of the last delivery day."""
    return files.join(files.agg(F.max("delivered_on").alias("delivered_on")), on="delivered_on", how="left_semi")


def registry_rows(content: bytes) -> Iterator[list[str | None]]:
    """Id, trade name and modality of every row of a registry file, found by their headers' prefixes."""
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader(io.StringIO(content.decode("latin-1"), newline=""), delimiter=";")
    header = [name.strip().upper() for name in next(rows, [])]
    places = [next((i for i, name in enumerate(header) if name.startswith(prefix)), len(header))
              for prefix, _ in REGISTRY_HEADER_RULES]
    for row in rows:
        if row:
            yield [row[i] if i < len(row) else None for i in places]


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Rows of delivered registry files (delivered_on, content) with the columns
    of ``operators`` that the jobs read, as text; empty fields are NULL.

    A file is parsed by one task; a file without content has no rows.
    """
    names = ["delivered_on", "registro_operadora", "nome_fantasia", "modalidade"]
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for day, content in zip(batch.column(0), batch.column(1)):
                columns = list(zip(*registry_rows(content.as_py() or b""))) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array([day.as_py()] * len(columns[0]), pa.date32()), *(pa.array(c, pa.string()) for c in columns)],
                    names=names)

    rows = files.select("delivered_on", "content").mapInArrow(
        parse, "delivered_on date, registro_operadora string, nome_fantasia string, modalidade string")
    return rows.select("delivered_on", *[null_tokens_to_null(c).alias(c) for c in names[1:]])


def delivery_places(header: list[str]) -> dict[str, int] | None:
    """Where a file has each column of ``DELIVERY_COLUMNS``; None if two headers give the same one."""
    places: dict[str, int] = {}
    for place, name in enumerate(header):
        upper = name.upper()
        column = DELIVERY_HEADERS.get(upper) or next((c for p, c in DELIVERY_PREFIXES.items() if upper.startswith(p)), None)
        if column in places:
            return None
        if column is not None:
            places[column] = place
    return places
