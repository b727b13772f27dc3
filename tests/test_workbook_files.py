"""Decoding .xlsx uploads on the executors, checked against the cells the test wrote."""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from bakehouse.plans import workbooks
from bakehouse.sources.workbook import header_rows, read_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path, sheets):
    """Write a minimal workbook: ``sheets`` is [(name, {row_index: [cell, ...]})].

    Strings go to the shared-string table, except ones starting with '!' which are written
    inline; ints and floats are numeric cells; None leaves the cell out (a sparse cell).
    """
    shared = []
    sheet_xml = []
    for _, rows in sheets:
        out = []
        for r, cells in sorted(rows.items()):
            cs = []
            for c, v in enumerate(cells):
                ref = f"{_col(c)}{r + 1}"
                if v is None:
                    continue
                if isinstance(v, (int, float)):
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif v.startswith("!"):
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1:])}</t></is></c>')
                else:
                    shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            out.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
        sheet_xml.append(f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{_REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')


def test_read_workbooks_decodes_cells(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    os.makedirs(f"{folder}/part-00")
    write_xlsx(
        f"{folder}/part-00/loja-a.xlsx",
        [
            ("tipos", {0: ["Relatório"], 2: ["id_tipo_produto", "descricao"], 3: [1, "Clássico"], 4: [2.0, "!Vegano"]}),
            ("produtos", {0: ["id_produto", None, "descricao"], 1: [7, None, "Oat, 1 & 2"], 2: [8, 9.5]}),
        ],
    )
    write_xlsx(f"{folder}/part-00/loja-b.xlsx", [("tipos", {0: ["id_tipo_produto"], 1: [45292]})])
    cells = read_workbooks(spark, folder)
    rows = sorted(
        (os.path.basename(r.workbook), r.sheet_index, r.sheet_name, r.row_index, list(r.cells)) for r in cells.collect()
    )
    assert rows == [
        ("loja-a.xlsx", 0, "tipos", 0, ["Relatório"]),
        ("loja-a.xlsx", 0, "tipos", 1, []),
        ("loja-a.xlsx", 0, "tipos", 2, ["id_tipo_produto", "descricao"]),
        ("loja-a.xlsx", 0, "tipos", 3, ["1", "Clássico"]),
        ("loja-a.xlsx", 0, "tipos", 4, ["2", "Vegano"]),
        ("loja-a.xlsx", 1, "produtos", 0, ["id_produto", "", "descricao"]),
        ("loja-a.xlsx", 1, "produtos", 1, ["7", "", "Oat, 1 & 2"]),
        ("loja-a.xlsx", 1, "produtos", 2, ["8", "9.5"]),
        ("loja-b.xlsx", 0, "tipos", 0, ["id_tipo_produto"]),
        ("loja-b.xlsx", 0, "tipos", 1, ["45292"]),
    ]
    headers = {(os.path.basename(r.workbook), r.sheet_index): r.header_row for r in header_rows(cells).collect()}
    assert headers == {("loja-a.xlsx", 0): 2, ("loja-a.xlsx", 1): 0, ("loja-b.xlsx", 0): 0}


def test_sheet_rows_round_trip_through_xlsx(spark, small_dir):
    """Write one workbook of the small tables to .xlsx and decode it back to the same cells."""
    cells = workbooks._cells(spark, small_dir)
    first = cells.agg({"workbook": "min"}).first()[0]
    rows = [r for r in cells.filter(cells.workbook == first).collect()]
    sheets = {}
    for r in rows:
        sheets.setdefault((r.sheet_index, r.sheet_name), {})[r.row_index] = ["!" + c for c in r.cells]
    folder = tempfile.mkdtemp(prefix="uploads-")
    write_xlsx(f"{folder}/book.xlsx", [(name, body) for (_, name), body in sorted(sheets.items())])
    back = read_workbooks(spark, folder).collect()
    got = sorted((r.sheet_index, r.row_index, list(r.cells)) for r in back)
    expected = sorted((r.sheet_index, r.row_index, list(r.cells)) for r in rows)
    assert got == expected
