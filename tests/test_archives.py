"""ZIP archive reading: member choice, header mapping, validation before emit.

Every archive here is built by the test; names, ids and amounts are made up.
"""

from __future__ import annotations

import io
import warnings
import zipfile

from pyspark.sql import functions as F
from quarterbook.sources.ledger import movements

HEADER = "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def _csv(header: str, rows: list[str]) -> bytes:
    return ("\r\n".join([header] + rows) + "\r\n").encode("latin-1")


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _frame(spark, items):
    return spark.createDataFrame(items, "archive_path string, content binary")


def test_registry_csv_is_read_latin1_with_canonical_headers(spark, scratch):
    from quarterbook.sources.registry import as_operators, scan_registry
    # a made-up registry file in the published layout
    text = ('Registro_ANS;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;Cidade\r\n'
            '300001;00000000000191;"OPERADORA ALFA";"Alfa Saúde";"Medicina de Grupo";"São Paulo"\r\n'
            '300002;00000000000272;"OPERADORA ""BETA""";;"Autogestão";Recife\r\n'
            'n/d;00000000000353;"SEM REGISTRO";"X";"Y";Z\r\n')
    with open(f"{scratch}/cadop.csv", "wb") as handle:
        handle.write(text.encode("latin-1"))
    reg = scan_registry(spark, f"{scratch}/cadop.csv")
    assert reg.columns == ["REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Nome_Fantasia", "Modalidade", "Cidade"]
    rows = {r.REGISTRO_OPERADORA: r for r in reg.collect()}
    assert rows[300001].Nome_Fantasia == "Alfa Saúde" and rows[300001].Cidade == "São Paulo"
    assert rows[300002].Razao_Social == 'OPERADORA "BETA"' and rows[300002].Nome_Fantasia is None
    assert None in rows
    assert as_operators(reg).columns == ["registro_operadora", "nome_fantasia", "modalidade"]


def test_reconciliation_counts_every_line_of_both_sides(spark, sf001):
    from quarterbook import jobs
    from quarterbook.sources.tables import read_table
    rec = jobs.archive_line_reconciliation(spark, sf001)
    sums = rec.agg(F.sum("archive_lines").alias("a"), F.sum("ledger_lines").alias("l"),
                   F.sum("difference").alias("d")).collect()[0]
    assert sums.a == jobs.scan_ledger_archives(spark, sf001).count()
    assert sums.l == read_table(spark, sf001, "ledger_lines").count()
    assert sums.d == sums.a - sums.l
