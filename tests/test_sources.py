"""File sources: envelopes, CSV exports, workbooks, and layouts that are rejected."""

from __future__ import annotations

import datetime as dt
import json
import zipfile

import pytest
from pyspark.sql import functions as F
from leaderwatch.sources.manifest import envelope_columns
from leaderwatch.sources.tables import Tables, table_path


@pytest.mark.parametrize("envelope, status, path", [
    ('{"url": "https://x/files/a/files/b.csv"}', "ok", "a/files/b.csv"), ('{"url": 5}', "no_url", None),
    ("123", "no_url", None), ('{"a": {"url": "x"}}', "no_url", None), ('{"url": "x"} more', "malformed", None),
    ('{"url": "x"},{}', "malformed", None), ('{"url": "x', "malformed", None), ("", "malformed", None),
    (None, "missing", None)])
def test_envelopes(spark, envelope, status, path):
    df = spark.createDataFrame([(envelope,)], "e string")
    row = df.select(*envelope_columns(F.col("e"))).first()
    assert (row.status, row.landed_path) == (status, path)


HEADER = ("Observer Employee ID,Observation ID,Questionnaire ID,Observation Type,Observed At,Submitted At,Observer Name,"
          "Observed Employee ID,Site Code,Work Group,Task,Crew Size,Safe Count,At Risk Count,Comments,Answers")


def write_xlsx(path, sheet, rows, settings=""):
    """A minimal workbook with shared strings, an inline string and a sparse cell."""
    strings = sorted({v for r in rows for v in r if isinstance(v, str)})
    idx = {s: i for i, s in enumerate(strings)}

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, dt.date):
            return f'<c r="{ref}" s="1"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>'
        if isinstance(v, str):
            return f'<c r="{ref}" t="s"><v>{idx[v]}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
        + "</row>" for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}>{settings}<sheets><sheet name="{sheet}" '
                                      'sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_declared_schema_rejects_a_reordered_export(spark, folders, tmp_path):
    from leaderwatch.sources.tables import read_table, table_path
    roster = Tables(spark, folders["sf0.001"]).roster_export
    cols = roster.columns
    swapped = cols[:3] + [cols[4], cols[3]] + cols[5:]
    roster.select(*swapped).write.parquet(table_path(str(tmp_path), "roster_export"))
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path), "roster_export")
    assert read_table(spark, folders["sf0.001"], "roster_export").columns == cols
