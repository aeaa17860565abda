"""Files that name their own columns: CSV folders and delivered registry files."""

from __future__ import annotations

import datetime as dt

from quarterbook.sources.registry import as_operators, scan_registry
from quarterbook.sources.tables import scan_table


def write(folder, **files):
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "wb") as handle:
            handle.write(text.encode("latin-1"))


def test_registry_folder_matches_columns_by_each_header(spark, scratch):
    # made-up registry files
    write(scratch, a='Registro_ANS;Nome_Fantasia;Modalidade;Cidade\n1;Alfa;M1;São Paulo\n',
          b='MODALIDADE_ATUAL;CIDADE;REGISTRO_OPERADORA;NOME_FANTASIA\nM2;"Re;cife";2;"Be""ta"\n',
          c='modalidade;registro\nM3;3\n')
    got = {tuple(r) for r in as_operators(scan_registry(spark, scratch)).collect()}
    assert got == {(1, "Alfa", "M1"), (2, 'Be"ta', "M2"), (3, None, "M3")}


def test_csv_table_matches_columns_by_each_header(spark, scratch):
    write(scratch, a="name,age\nann,30\n", b="age,name,plan\n40,bob,x\n")
    table = scan_table(spark, scratch, "csv")
    assert dict(table.dtypes)["age"] == "int"
    assert {(r.name, r.age, r.plan) for r in table.collect()} == {("ann", 30, None), ("bob", 40, "x")}
