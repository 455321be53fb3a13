from datetime import datetime

import pytest

from siteroll.reports.delivery import inactive_since_archive
from siteroll.sources.workbooks import (
    WorkbookError,
    load_archive,
    read_reasons,
    read_statuses,
    snapshot_workbook_load,
)
from siteroll.sources.xlsx import MissingColumnError, read_columns
from siteroll.storage.tables import StoredTable
from tests.builders import cnpj, collect_sorted, site, table, write_registry
from tests.sheets import text_cell_xml, text_rows_xml, workbook

HEADERS = ["cnpj", "situacao"]


def test_all_cell_types_are_read_as_strings():
    shared_strings = (
        "<si><t>cnpj</t></si><si><r><t>At</t></r><r><rPr><b/></rPr><t>iva </t></r>"
        "<rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows = f"""
        <row r="1">{text_cell_xml("B1", "situacao")}<c r="AB1" t="s"><v>0</v></c>
            {text_cell_xml("AC1", "cnpj")}</row>
        <row r="2"><c r="B2" t="s"><v>1</v></c>{text_cell_xml("AB2", "007")}
            {text_cell_xml("AC2", "x")}</row>
        <row r="3">{text_cell_xml("A3", "only another column")}<c r="B3" t="s"><v>2</v></c></row>
        <row r="7"><c r="AB7"><v>1.2345678000195E13</v></c></row>
        <row><c/><c t="str"><f>A1</f><v>Baixada</v></c></row>
        <row r="9"><c r="B9" t="e"><v>#N/A</v></c><c r="AB9"><v>191.0</v></c></row>
        <row r="10"><c r="B10"><v>0</v></c><c r="AB10"><v>2.5</v></c></row><row r="11"/>
    """
    assert read_columns(workbook(rows, shared_strings), HEADERS) == [
        (2, "007", "Ativa "),
        (7, "12345678000195", None),
        (8, None, "Baixada"),
        (9, "191", None),
        (10, "2.5", "0"),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        "",
        text_rows_xml(["cnpj", "Situacao"], ["1", "Ativa"]),
        text_rows_xml([], HEADERS),
    ],
)
def test_headers_must_match_exactly_in_first_row(rows):
    with pytest.raises(MissingColumnError, match="situacao"):
        read_columns(workbook(rows), HEADERS)


def test_invalid_files_are_quarantined_without_partial_load(spark, tmp_path):
    valid_rows_xml = text_rows_xml(HEADERS, ["01", "Ativa"], ["01", "Ativa"])
    # The corrupt files are synthetic test data.
    contents = {
        "good": workbook(valid_rows_xml),
        "header only": workbook(text_rows_xml(HEADERS)),
        "cut off": workbook(valid_rows_xml)[:-40],
        "empty": b"",
        "broken later": workbook(valid_rows_xml + "<row><c>"),
        "no status": workbook(text_rows_xml(["cnpj"], ["01"])),
    }
    files = [
        {"caminho": k, "nome_plano": "007", "conteudo": v} for k, v in contents.items()
    ]
    loaded_df = load_archive(table(spark, "planilhas", files), str(tmp_path))
    assert collect_sorted(loaded_df) == [
        ("good", 2, "007", "01", "Ativa"),
        ("good", 3, "007", "01", "Ativa"),
    ]
    quarantined_rows = collect_sorted(
        StoredTable(spark, f"{tmp_path}/tables/quarantine").read()
    )
    assert all(reason for *_, reason in quarantined_rows)
    assert {path: outcome for path, outcome, _ in quarantined_rows} == {
        **dict.fromkeys(["cut off", "empty", "broken later"], "unreadable"),
        "no status": "missing_column",
    }


def test_sample_archive_load_excludes_notes(spark, sample_dir):
    rows = collect_sorted(
        snapshot_workbook_load(spark, sample_dir), "caminho", "sheet_row", "cnpj"
    )
    assert len({row[:2] for row in rows}) == len(rows) > 500
    assert all(
        site_cnpj is None or site_cnpj.strip().isdigit() for *_, site_cnpj in rows
    )


def test_closures_are_detected_against_latest_valid_workbook(spark, tmp_path):
    def make_archive_row(month, *rows, plan_name="007", headers=HEADERS):
        return {
            "caminho": f"{plan_name}/{month}",
            "nome_plano": plan_name,
            "modificado_em": datetime(2023, month, 20),
            "conteudo": workbook(text_rows_xml(headers, *rows)),
        }

    unpadded_cnpj = cnpj(2).lstrip("0")
    data_dir = write_registry(
        tmp_path / "data",
        estabelecimentos=[site(company, situacao="BAIXADA") for company in (1, 2, 3)]
        + [site(4)],
        planilhas=[
            make_archive_row(9, [cnpj(1), "Ativa"]),
            make_archive_row(
                10,
                [unpadded_cnpj, "Ativa"],
                [unpadded_cnpj, "Ativa"],
                [cnpj(4), "Ativa"],
            ),
            make_archive_row(11, [cnpj(3), "Ativa"], headers=["cnpj", "estado"]),
            make_archive_row(12, [cnpj(3), "Ativa"], plan_name="008"),
        ],
    )
    assert collect_sorted(inactive_since_archive(spark, data_dir), "cnpj") == [
        (cnpj(2),)
    ]


def test_reasons_are_read_from_all_workbooks_in_directory(spark, tmp_path):
    header = ["descricao", "motivo_situacao"]
    (tmp_path / "a.xlsx").write_bytes(
        workbook(text_rows_xml(header, ["Extinção", "01"], ["x", "?"]))
    )
    (tmp_path / "b.XLSX").write_bytes(
        workbook(text_rows_xml(header, ["Again", "1"], ["", "2"]))
    )
    (tmp_path / "~$a.xlsx").write_bytes(b"lock file")
    assert collect_sorted(read_reasons(spark, tmp_path)) == [(1, "Extinção"), (2, None)]


def test_read_statuses_raises_on_missing_or_invalid_workbook(spark, tmp_path):
    with pytest.raises(WorkbookError, match="no workbook"):
        read_statuses(spark, tmp_path)
    (tmp_path / "a.xlsx").write_bytes(workbook(text_rows_xml(["cnpj"])))
    with pytest.raises(WorkbookError, match="a.xlsx: no column headed situacao"):
        read_statuses(spark, tmp_path / "a.xlsx")
